"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.catalog import QUERIES
from martwright.definitions import load_query_definition, with_common_terms
from martwright.plans.load.screening import EXPORT_QUARANTINE
from martwright.sources.dataset import (
    EXPORT_LINES,
    ORDER_CORRECTIONS,
    ORDER_FEED,
    SCHEMAS,
    table_path,
)
from martwright.sources.store import TableStore
from martwright.streaming import queries
from martwright.streaming.exports import ExportIngest
from martwright.streaming.health import FeedHealth
from martwright.streaming.inputs import stream_export_files, stream_parquet
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    parse_date,
    collect_rows,
    collect_sorted_rows,
    query_rows,
    write_dataset,
    write_text_files,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_export_ingest": EXPORT_LINES,
    "stream_daily_region_sales": ORDER_FEED,
    "stream_top_customers_per_quarter": ORDER_FEED,
    "stream_longest_order_gap": ORDER_FEED,
    "stream_order_baskets": ORDER_FEED,
    "stream_feed_health": ORDER_FEED,
    "stream_order_corrections": ORDER_CORRECTIONS,
}


class FileStreamSource:
    """A copy of a dataset in which one table starts empty and is populated one file at a time."""

    def __init__(self, dataset: str, table: str, base_dir: Path) -> None:
        self.data_dir = str(base_dir)
        for static_table in SCHEMAS.keys() - {table}:
            shutil.copyfile(
                table_path(dataset, static_table),
                table_path(self.data_dir, static_table),
            )
        self.output = str(base_dir / "output")
        self.path = Path(table_path(self.data_dir, table))
        self.path.mkdir()
        self._schema = SCHEMAS[table]

    def deliver(self, rows: list[tuple]) -> None:
        """Write rows to a new Parquet file atomically, so a running job never reads a partial file."""
        temp_path = self.path / ".arriving"
        pq.write_table(to_arrow_table(rows, self._schema), temp_path)
        temp_path.rename(self.path / f"{len(list(self.path.iterdir()))}.parquet")


def shuffle_and_split_rows(dataset, table, num_batches):
    rows = query_rows(dataset, f"FROM {table}")
    Random(0).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


def run_with_injected_failure(spark, query, source, monkeypatch, after_commit):
    """Run the query and fail its next micro-batch just before or just after the table commit."""
    original_commit = TableStore.commit

    def failing_commit(store, *staged, **kwargs):
        if after_commit:
            original_commit(store, *staged, **kwargs)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        query(spark, source.data_dir, source.output)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_out_of_order_batches_with_restarts_match_query_definition(
    spark, awkward, tmp_path, monkeypatch, name
):
    query = QUERIES[name]
    source = FileStreamSource(awkward, SOURCE_TABLE_BY_QUERY[name], tmp_path)
    query(spark, source.data_dir, source.output)
    batches = shuffle_and_split_rows(awkward, SOURCE_TABLE_BY_QUERY[name], 3)
    for batch, fail_after_commit in zip(batches, (None, True, False)):
        source.deliver(batch)
        if fail_after_commit is not None:
            run_with_injected_failure(
                spark, query, source, monkeypatch, fail_after_commit
            )
        result_df = query(spark, source.data_dir, source.output)
    assert_matches_sql(result_df, awkward, load_query_definition(name))
    if name == "stream_order_corrections":
        stored_df = TableStore(spark, source.output).read("order_detail")
        assert_matches_sql(
            stored_df, awkward, with_common_terms("FROM corrected_lines")
        )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("martwright.streaming.inputs.BATCH_BYTES", 1)
    source = FileStreamSource(awkward, ORDER_FEED, tmp_path)
    for batch in shuffle_and_split_rows(awkward, ORDER_FEED, 4):
        source.deliver(batch)
    result_df = queries.stream_feed_health(spark, source.data_dir, source.output)
    assert_matches_sql(result_df, awkward, load_query_definition("stream_feed_health"))
    assert TableStore(spark, source.output).notes[FeedHealth.name] == 3


def test_customer_ids_are_stable_across_batches_and_restarts(
    spark, sample, tmp_path, monkeypatch
):
    query = queries.stream_customer_keys
    source = FileStreamSource(sample, EXPORT_LINES, tmp_path)
    previous_ids = set()
    for batch, fail_after_commit in zip(
        shuffle_and_split_rows(sample, EXPORT_LINES, 2), (False, True)
    ):
        source.deliver(batch)
        run_with_injected_failure(spark, query, source, monkeypatch, fail_after_commit)
        result_df = query(spark, source.data_dir, source.output)
        current_ids = set(collect_rows(result_df.select("name", "customer_id")))
        assert previous_ids < current_ids
        previous_ids = current_ids
    definition_sql = load_query_definition("stream_customer_keys")
    for columns in (["name", "is_new", "record_count"], ["customer_id", "is_new"]):
        expected_sql = f"SELECT {', '.join(columns)} FROM ({definition_sql})"
        assert_matches_sql(result_df.select(columns), sample, expected_sql)


def test_text_files_are_ingested_incrementally(spark, awkward, tmp_path):
    lines = query_rows(awkward, "FROM export_lines")
    job = ExportIngest(TableStore(spark, str(tmp_path / "output")))
    for is_first_batch in (True, False):
        batch_lines = [line for line in lines if (line[0] == "b.tsv") == is_first_batch]
        input_dir = write_text_files(tmp_path / "inbox", batch_lines)
        result_df = job.catch_up(stream_export_files(spark, input_dir))
    assert_matches_sql(
        result_df, awkward, load_query_definition("stream_export_ingest")
    )
    assert_matches_sql(
        job.store.read(EXPORT_QUARANTINE).drop("offending_text"),
        awkward,
        f"FROM ({load_query_definition('export_rejects')})"
        " WHERE reason IN ('short_line', 'bad_quantity', 'bad_date')",
    )


@pytest.fixture
def feed_inbox(tmp_path):
    dataset = write_dataset(tmp_path / "data", mart_product=[(1, "Saw", "2.5", 1)])
    return FileStreamSource(dataset, ORDER_FEED, tmp_path)


def make_feed_row(
    order_id, order_date="2025-01-01", time="00:00:00", customer=7, quantity=1
):
    return order_id, customer, 1, order_date, quantity, f"2025-01-01 {time}"


def test_late_arriving_line_splits_existing_order_gap(spark, feed_inbox):
    def ingest_and_get_gaps(*rows):
        feed_inbox.deliver(rows)
        gaps_df = queries.stream_longest_order_gap(
            spark, feed_inbox.data_dir, feed_inbox.output
        )
        return collect_rows(gaps_df)

    initial_gaps = ingest_and_get_gaps(
        make_feed_row(1, "2025-01-01"), make_feed_row(2, "2025-01-31")
    )
    assert initial_gaps == [
        (7, 2, parse_date("2025-01-01"), parse_date("2025-01-31"), 30)
    ]
    updated_gaps = ingest_and_get_gaps(
        make_feed_row(1, "2025-01-01"), make_feed_row(3, "2025-01-11")
    )
    assert updated_gaps == [
        (7, 3, parse_date("2025-01-11"), parse_date("2025-01-31"), 20)
    ]


def test_late_arriving_line_merges_two_baskets(spark, feed_inbox):
    def ingest_and_get_basket_sizes(*rows):
        feed_inbox.deliver(rows)
        baskets_df = queries.stream_order_baskets(
            spark, feed_inbox.data_dir, feed_inbox.output
        )
        return [basket[3] for basket in collect_sorted_rows(baskets_df)]

    times = ("10:00:00", "11:00:00", "11:30:00.000001")
    assert ingest_and_get_basket_sizes(
        *(make_feed_row(n, time=time) for n, time in enumerate(times))
    ) == [1, 1, 1]
    assert ingest_and_get_basket_sizes(make_feed_row(9, time="10:30:00")) == [3, 1]


def test_product_return_promotes_next_customer_into_top_five(spark, feed_inbox):
    def ingest_and_get_top_customers(*orders):
        feed_inbox.deliver(
            [
                make_feed_row(n, customer=customer_id, quantity=qty)
                for n, customer_id, qty in orders
            ]
        )
        query = queries.stream_top_customers_per_quarter
        return [
            row[2]
            for row in collect_sorted_rows(
                query(spark, feed_inbox.data_dir, feed_inbox.output)
            )
        ]

    assert ingest_and_get_top_customers(*((n, n, 10 * n) for n in range(1, 8))) == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert ingest_and_get_top_customers((8, 7, -69)) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_keys",
        "stream_longest_order_gap",
        "stream_order_baskets",
        "stream_top_customers_per_quarter",
    ],
)
def test_single_row_batch_reads_and_rewrites_only_affected_key_ranges(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("martwright.sources.key_ranges.ROWS_PER_RANGE", 40)
    table = SOURCE_TABLE_BY_QUERY.get(name, EXPORT_LINES)
    dataset = write_dataset(tmp_path / "data", mart_product=[(1, "Saw", "2.5", 1)])
    source = FileStreamSource(dataset, table, tmp_path)
    row_ids = range(2, 1203)
    if table == EXPORT_LINES:
        *initial_rows, last_row = [
            ("f.tsv", n, f"Name {n % 600}" + "\tx" * 10) for n in row_ids
        ]
    else:
        *initial_rows, last_row = [
            make_feed_row(n, customer=n % 600, quantity=n) for n in row_ids
        ]

    def ingest_and_get_range_paths(rows):
        source.deliver(rows)
        QUERIES[name](spark, source.data_dir, source.output)
        tables = TableStore(spark, source.output).tables.values()
        return {path for files in tables for path in files.paths if "_from=" in path}

    paths_before = ingest_and_get_range_paths(initial_rows)
    reads = []
    original_locate = TableStore.locate
    monkeypatch.setattr(
        TableStore,
        "locate",
        lambda *args: reads.append(args[1]) or original_locate(*args),
    )
    rewritten_paths = paths_before - ingest_and_get_range_paths([last_row])
    *batch_reads, _result_read = reads
    assert 0 < len(rewritten_paths) <= 2 and len(paths_before) > 8
    assert (
        paths_before & {path for files in batch_reads for path in files.paths}
        == rewritten_paths
    )


def test_running_job_publishes_after_each_micro_batch(spark, feed_inbox):
    job = FeedHealth(TableStore(spark, feed_inbox.output))
    stream_df = stream_parquet(spark, str(feed_inbox.path), SCHEMAS[ORDER_FEED])
    streaming_query = job.start(stream_df, every="100 milliseconds")
    try:
        for delivery_count in (1, 2):
            feed_inbox.deliver([make_feed_row(1)])
            streaming_query.processAllAvailable()
            assert collect_rows(job.result().select("deliveries", "line_count")) == [
                (delivery_count, 1)
            ]
    finally:
        streaming_query.stop()


def test_resume_without_checkpoint_raises_runtime_error(spark, feed_inbox):
    TableStore(spark, feed_inbox.output).commit(notes={FeedHealth.name: 5})
    with pytest.raises(RuntimeError, match="cannot resume"):
        queries.stream_feed_health(spark, feed_inbox.data_dir, feed_inbox.output)
