import shutil
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from martwright.sources import key_ranges, scratch
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.store import ConcurrentWriteError, TableExistsError, TableStore
from tests.support import create_df, settings, collect_sorted_rows

SCHEMA = "id long, label string"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a store+é%")


@pytest.fixture
def store(spark, root):
    return TableStore(spark, root)


def test_create_overwrites_table_only_with_replace_flag(spark, store, root):
    store.create("t", create_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(TableExistsError):
        store.create("t", create_df(spark, [(2, "refused")], SCHEMA))
    snapshot_df = store.read("t")
    store.create("t", create_df(spark, [(3, "new")], SCHEMA), replace=True)
    assert collect_sorted_rows(TableStore(spark, root).read("t")) == [(3, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_staged_tables_are_committed_atomically(spark, store, root):
    staged = [
        store.stage(name, create_df(spark, [(1, name)], SCHEMA)) for name in ("a", "b")
    ]
    assert not TableStore(spark, root).tables
    store.commit(*staged, notes={"batch": 4})
    reopened = TableStore(spark, root)
    assert (set(reopened.tables), reopened.notes) == ({"a", "b"}, {"batch": 4})


def test_failed_write_leaves_table_unchanged(spark, store, root):
    df = store.create("t", create_df(spark, [(1, "kept")], SCHEMA))
    with pytest.raises(PySparkException):
        failing_df = df.withColumn("label", raise_error("lost").cast("string"))
        store.create("t", failing_df, replace=True)
    assert collect_sorted_rows(TableStore(spark, root).read("t")) == [(1, "kept")]


def test_stale_writer_raises_concurrent_write_error(spark, store, root):
    TableStore(spark, root).commit(notes={"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        store.commit(notes={"writer": "second"})
    assert TableStore(spark, root).notes == {"writer": "first"}


def test_open_and_refresh_load_latest_commit(spark, store, root):
    reader = TableStore(spark, root)
    for version in range(1, 20):
        store.commit(notes={"number": version})
        assert TableStore(spark, root).notes["number"] == version
        if version % 6 == 0:
            reader.refresh()
            assert reader.version == version


def test_merge_rewrites_only_files_with_matching_keys(spark, store):
    for rows in ([(1, "a"), (2, "b")], [(3, "c"), (4, "d"), (5, "e")]):
        store.commit(
            store.stage_append("t", create_df(spark, rows, SCHEMA).coalesce(1))
        )
    files_before = set(store.read("t").inputFiles())
    keys_df = create_df(spark, [(3,), (4,), (4,), (6,)], "id long")
    store.commit(
        store.stage_merge("t", create_df(spark, [(3, "C"), (6, "F")], SCHEMA), keys_df)
    )
    assert collect_sorted_rows(store.read("t")) == [
        (1, "a"),
        (2, "b"),
        (3, "C"),
        (5, "e"),
        (6, "F"),
    ]
    assert len(files_before & set(store.read("t").inputFiles())) == 1
    assert len(store.unused_folders()) == 1


def test_single_row_merge_reads_and_rewrites_one_key_range(spark, store, monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 100)
    df = create_df(spark, [(key, "old") for key in range(2000)], SCHEMA)
    store.commit(store.stage_merge("t", df, df.select("id")))
    paths_before = set(store.locate("t"))
    update_df = create_df(spark, [(777, "new")], SCHEMA)
    assert len(paths_before) > 10
    assert len(store.read_keys("t", update_df.select("id")).inputFiles()) == 1
    store.commit(store.stage_merge("t", update_df, update_df.select("id")))
    assert len(paths_before - set(store.locate("t"))) == 1
    range_df = store.read_between("t", "id", 776, 777)
    assert (
        collect_sorted_rows(range_df) == [(776, "old"), (777, "new")]
        and len(range_df.inputFiles()) <= 2
    )


@pytest.mark.parametrize("listed_files", [3, 100])
def test_repeated_merges_match_dict_reference_model(
    spark, store, monkeypatch, listed_files
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 8)
    monkeypatch.setattr("martwright.sources.store.MAX_SUPERSEDED_FILES", listed_files)
    store.create("t", spark.range(0, 400, 2, 20).withColumn("label", lit("first")))
    expected, rng = dict.fromkeys(range(0, 400, 2), "first"), Random(0)
    for batch_size in (3, 6, 6, 60):
        keys = rng.sample(range(-20, 420), batch_size)
        upserts = dict.fromkeys(keys[::2], f"one of {batch_size}")
        expected = {key: expected[key] for key in expected.keys() - set(keys)} | upserts
        keys_df = create_df(spark, zip(keys), "id long")
        store.commit(
            store.stage_merge("t", create_df(spark, upserts.items(), SCHEMA), keys_df)
        )
        assert sum(map(len, store.tables["t"].superseded.values())) <= listed_files
        shallow_clone = TableStore(spark)
        shallow_clone.commit(store.share("t"))
        assert collect_sorted_rows(shallow_clone.read("t")) == sorted(expected.items())
        assert collect_sorted_rows(shallow_clone.read_keys("t", keys_df)) == sorted(
            upserts.items()
        )


def test_store_is_readable_after_copy_to_new_location(spark, store, root, tmp_path):
    store.commit(
        store.stage("t", create_df(spark, [(1, "a"), (2, "b")], SCHEMA), ["label"])
    )
    copied_store = TableStore(spark, str(shutil.copytree(root, tmp_path / "copy")))
    assert collect_sorted_rows(copied_store.read("t")) == [(1, "a"), (2, "b")]
    assert all("/copy/" in path for path in copied_store.locate("t"))


def test_csv_round_trips_special_characters_and_avoids_scientific_notation(
    spark, tmp_path
):
    labels = [
        "",
        " a ",
        'say "hi", twice',
        "back\\",
        "#1",
        "NULL",
        "two\nlines",
        "a\r\nb\r",
        "李",
    ]
    rows = [(139903375.94 + i, label) for i, label in enumerate(labels)]
    csv_dir = tmp_path / "t"
    schema = "total double, label string"
    write_csv(create_df(spark, rows, schema), str(csv_dir))
    assert collect_sorted_rows(read_csv(spark, str(csv_dir), schema)) == rows
    first_file = min(csv_dir.glob("*.csv"))
    assert first_file.read_text().startswith('total,label\n139903375.94,""\n')


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not ours").mkdir()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    ):
        unscoped_df = scratch.materialize(spark.range(3))
        with scratch.scratch_scope():
            scratch.materialize_all(spark.range(1), spark.range(2))
            assert len(list(tmp_path.iterdir())) == 4
    assert len(list(tmp_path.iterdir())) == 2
    assert unscoped_df.count() == 3


def test_keeps_only_result_releases_intermediate_tables(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_dfs = []

    @scratch.keeps_only_result
    def duplicate_rows(df):
        intermediate_dfs.append(scratch.materialize(df))
        return intermediate_dfs[0].union(df)

    result_df = duplicate_rows(input_df)
    assert [
        scratch.is_retained(df) for df in (input_df, *intermediate_dfs, result_df)
    ] == [True, False, True]
    scratch.release(input_df, result_df.select("id"))
    assert not scratch.is_retained(input_df) and result_df.count() == 6


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.new_scratch_path(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(spark)
