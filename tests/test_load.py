"""Tests for the full load from text files. The malformed export lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from martwright.definitions import load_query_definition
from martwright.operators.constraints import ConstraintError
from martwright.plans.load import order_lines
from martwright.plans.load.job import (
    InvalidExportError,
    load_export,
    scan_export,
    summarize_load,
)
from martwright.plans.load.screening import EXPORT_QUARANTINE
from martwright.plans.load.tables import (
    BUILDERS,
    BuildResult,
    build_product,
    build_region,
)
from martwright.schema import MART_TABLES, ORDER_DETAIL, PRODUCT, REGION
from martwright.sources.dataset import read_export, read_mart
from martwright.sources.export_files import HEADER, read_export_files
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore
from tests.datasets import SMALL_EXPORT
from tests.support import (
    assert_matches_sql,
    parse_date,
    make_export_rows,
    collect_rows,
    settings,
    collect_sorted_rows,
    query_rows,
    write_text_files,
)

MALFORMED_EXPORT = make_export_rows(
    {
        "f.tsv": [
            "Al|a|b|Ard|North|Saw;Axe;Mop|Tools;Tools;Odd|Sharp;Sharp"
            "|1;x;3|1;1.5;2|20240101;20240230",
            "",
            "Cut|off",
        ]
    }
)
QUERY_BY_TABLE = {
    "region": "dim_region",
    "country": "dim_country",
    "customer": "dim_customer",
    "product_category": "dim_category",
    "product": "dim_product",
    "order_detail": "fact_order_detail",
}


@pytest.fixture
def small_files(tmp_path):
    return write_text_files(tmp_path / "small", SMALL_EXPORT)


@pytest.fixture
def awkward_files(awkward, tmp_path):
    return write_text_files(
        tmp_path / "awkward", query_rows(awkward, "FROM export_lines")
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "mart")


def contents(store):
    return {
        table.name: collect_sorted_rows(store.read(table.name)) for table in MART_TABLES
    }


SMALL_TABLES = {
    "region": [(1, "North"), (2, "South")],
    "country": [
        (1, "Italy", 2),
        (2, "Norway", 1),
        (3, "Portugal", 2),
        (4, "Sweden", 1),
    ],
    "customer": [
        (1, "Ana", "de Sa", "2 Oak Rd", "Porto", 3),
        (2, "Bo", "Lund", "1 Elm St", "Oslo", 2),
        (3, "Dee", "O'Hara", "4 Fir Av", "Rome", 1),
        (4, "Kit", "", "3 Ash Ln", "Lund", 4),
    ],
    "product_category": [
        (1, "Drinks", "Hot"),
        (2, "Grains", "Dry"),
        (3, "Spreads", "Sweet"),
    ],
    "product": [
        (1, "Jam", 10.2, 3),
        (2, "Oats", 14.9, 2),
        (3, "Tea", 2.5, 1),
        (4, "Wafer", 1, 2),
    ],
    "order_detail": [
        (1, 2, 3, parse_date("2020-01-05"), 1),
        (2, 2, 1, parse_date("2020-01-15"), 1),
        (3, 2, 3, parse_date("2020-01-25"), 1),
        (4, 1, 1, parse_date("2020-04-01"), 2),
        (5, 1, 1, parse_date("2020-04-01"), 2),
        (6, 4, 2, parse_date("2020-02-29"), 1),
        (7, 3, 3, parse_date("2020-12-31"), 3),
        (8, 3, 1, parse_date("2021-01-02"), 1),
    ],
}


@pytest.mark.parametrize(
    ("block_bytes", "broadcast"), [(257, 10**6), (1 << 20, 10**6), (4096, 0)]
)
def test_line_numbers_are_independent_of_file_splits(
    spark, awkward, awkward_files, as_if_large, monkeypatch, block_bytes, broadcast
):
    monkeypatch.setattr(
        "martwright.sources.export_files.MAX_BROADCAST_BLOCKS", broadcast
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        export = read_export_files(spark, awkward_files)
    expected = read_export(spark, awkward)
    assert collect_sorted_rows(export.raw_records()) == collect_sorted_rows(
        expected.raw_records()
    )


def test_reads_gzip_file_without_trailing_newline(spark, tmp_path):
    text = "\n".join(line for _, _, line in SMALL_EXPORT)
    (tmp_path / "sales.tsv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = read_export_files(spark, str(tmp_path)).raw_records()
    assert collect_sorted_rows(records_df.select("line_no", "name"))[-1] == (
        5,
        "Dee O'Hara",
    )


def test_reads_plain_nested_and_multi_part_files_together(spark, tmp_path):
    input_dir = tmp_path / "in + é"
    parts = [(f"part-{line_no + 7}", 1, text) for _, line_no, text in SMALL_EXPORT]
    write_text_files(input_dir / "file_name=sales%3A1.tsv", parts)
    for directory in (input_dir, input_dir / "north"):
        write_text_files(directory, SMALL_EXPORT)
    assert collect_sorted_rows(
        read_export_files(spark, str(input_dir)).raw_records()
    ) == [
        (file_name, line_no, *text.split("\t"))
        for file_name in ("north/sales.tsv", "sales.tsv", "sales:1.tsv")
        for _, line_no, text in SMALL_EXPORT[1:]
    ]
    single_file_df = read_export_files(
        spark, str(input_dir / "north" / "sales.tsv")
    ).raw_records()
    assert {row.file_name for row in single_file_df.collect()} == {"sales.tsv"}


def test_scan_quarantines_short_lines(spark, tmp_path, output):
    records_df = scan_export(
        spark, write_text_files(tmp_path / "in", MALFORMED_EXPORT), output
    )
    assert collect_rows(records_df.select("line_no", "name")) == [(2, "Al")]
    quarantine_df = TableStore(spark, output).read(EXPORT_QUARANTINE)
    assert collect_rows(quarantine_df) == [("f.tsv", 4, 0, "short_line", "Cut\toff")]


def test_edge_case_load_matches_sql_definitions(spark, awkward, awkward_files, output):
    store = load_export(spark, awkward_files, output)
    for table_name, query_name in QUERY_BY_TABLE.items():
        assert_matches_sql(
            store.read(table_name), awkward, load_query_definition(query_name)
        )
    rejects_df = store.read(EXPORT_QUARANTINE).drop("offending_text")
    assert_matches_sql(rejects_df, awkward, load_query_definition("export_rejects"))


@pytest.mark.parametrize(
    ("block_bytes", "large"), [(257, False), (5000, True), (1 << 20, False)]
)
def test_assigns_order_ids_without_global_sort(
    spark, awkward, awkward_files, monkeypatch, block_bytes, large
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        export = read_export_files(spark, awkward_files)
    mart = read_mart(spark, awkward)
    physical_plans = []

    def materialize_spy(df):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    non_broadcast_dfs = [mart.customer, mart.product] if large else []
    monkeypatch.setattr(
        order_lines, "fits_broadcast", lambda df: df not in non_broadcast_dfs
    )
    monkeypatch.setattr("martwright.plans.load.screening.materialize", materialize_spy)
    lines_df = materialize_spy(BUILDERS[ORDER_DETAIL](export, mart).rows)
    assert len(physical_plans) == 2 and "rangepartitioning" not in "".join(
        physical_plans
    )
    expected_sql = f"""
        SELECT id AS order_id, parent_id AS customer_id, product_id, order_date, quantity_ordered
        FROM ({load_query_definition("load_against_stored_parents")}) WHERE table_name = 'order_detail'
    """
    assert_matches_sql(lines_df, awkward, expected_sql)


def test_strict_load_rejects_hidden_files(spark, small_files, output):
    for file_name in ("_late.tsv", "_SUCCESS", ".gone.tsv.crc", "north/.draft.tsv"):
        path = Path(small_files, file_name)
        path.parent.mkdir(exist_ok=True)
        path.write_text(HEADER)
    assert read_export_files(spark, small_files).hidden_files == (
        "_late.tsv",
        "north/.draft.tsv",
    )
    with pytest.raises(InvalidExportError, match="hidden_file in _late.tsv.* all: 2"):
        load_export(spark, small_files, output, strict=True)


def test_invalid_records_are_quarantined_and_rerun_overwrites_all_tables(
    spark, tmp_path, small_files, output
):
    store = load_export(
        spark, write_text_files(tmp_path / "faulty", MALFORMED_EXPORT), output
    )
    assert collect_sorted_rows(store.read(EXPORT_QUARANTINE).drop("file_name")) == [
        (2, 2, "bad_date", "20240230"),
        (2, 2, "bad_price", "x"),
        (2, 2, "bad_quantity", "1.5"),
        (2, 2, "unknown_product", "Axe"),
        (2, 3, "unknown_category", "Odd"),
        (4, 0, "short_line", "Cut\toff"),
    ]
    store = load_export(spark, small_files, output, strict=True, resume=True)
    assert contents(store) == SMALL_TABLES
    assert store.read(EXPORT_QUARANTINE).isEmpty()


def test_failed_strict_load_leaves_tables_unchanged(
    spark, tmp_path, small_files, output
):
    tables_before = load_export(spark, small_files, output).tables
    malformed_dir = write_text_files(tmp_path / "faulty", MALFORMED_EXPORT)
    with pytest.raises(
        InvalidExportError, match="bad_date in f.tsv, line 2, item 2 .* all: 6"
    ):
        load_export(spark, malformed_dir, output, strict=True)
    assert TableStore(spark, output).tables == tables_before


def test_constraint_violation_prevents_publishing(
    spark, small_files, output, monkeypatch
):
    def build_region_with_duplicate_ids(export, parents):
        return BuildResult(
            build_region(export, parents).rows.withColumn("region_id", lit(1))
        )

    monkeypatch.setitem(BUILDERS, REGION, build_region_with_duplicate_ids)
    with pytest.raises(ConstraintError, match="region.region_id primary_key: 1"):
        load_export(spark, small_files, output)
    assert not TableStore(spark, output).tables


def test_interrupted_load_resumes_from_completed_tables(
    spark, small_files, output, monkeypatch
):
    def build_product_failing_on_write(export, parents):
        failing_col = expr("if(product_id < 3, product_name, raise_error('stop'))")
        return BuildResult(
            build_product(export, parents).rows.withColumn("product_name", failing_col)
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="stop"):
        patch.setitem(BUILDERS, PRODUCT, build_product_failing_on_write)
        load_export(spark, small_files, output)
    assert not TableStore(spark, output).tables
    unused_folders_before = TableStore(spark, output).unused_folders()

    store = load_export(spark, small_files, output, resume=True)
    assert store.unused_folders() == unused_folders_before
    assert contents(store) == SMALL_TABLES
    assert collect_rows(summarize_load(store)) == [
        ("region", 1, 2, 2, 0),
        ("country", 1, 4, 4, 6),
        ("customer", 1, 4, 4, 10),
        ("product_category", 1, 3, 3, 0),
        ("product", 2, 4, 4, 8),
        ("order_detail", 2, 8, 8, 33),
    ]
    files_before = set(Path(output).rglob("*"))
    load_export(spark, small_files, output, resume=True)
    assert set(Path(output).rglob("*")) == files_before


def test_header_only_files_produce_empty_tables(spark, tmp_path, output):
    input_dir = write_text_files(
        tmp_path / "in", [("a.tsv", 1, HEADER), ("b.tsv", 1, HEADER)]
    )
    summary_df = summarize_load(load_export(spark, input_dir, output, strict=True))
    assert [row[2:] for row in collect_rows(summary_df)] == [(0, 0, 0)] * 6


def test_duplicate_name_resolves_to_highest_id(spark, tmp_path, output):
    lines = [
        "Al  Bo|2 Quay|Oslo|Ard|South|Saw|Tools|Sharp|2|1|20240101",
        "Al Bo|1 Quay|Oslo|Ard|North|Saw|Tools|Blunt|10|1|20240101",
    ]
    input_dir = write_text_files(tmp_path / "in", make_export_rows({"f.tsv": lines}))
    tables = contents(load_export(spark, input_dir, output))
    assert tables["country"] == [(1, "Ard", 1), (2, "Ard", 2)]
    assert [(row[3], row[5]) for row in tables["customer"]] == [
        ("1 Quay", 2),
        ("2 Quay", 2),
    ]
    assert tables["product"] == [(1, "Saw", 2, 2), (2, "Saw", 10, 2)]
    assert [row[:3] for row in tables["order_detail"]] == [(1, 2, 2), (2, 2, 2)]
