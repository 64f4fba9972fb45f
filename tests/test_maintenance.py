"""Tests for the maintenance jobs' stored output, failure recovery and idempotency."""

from collections import Counter
from fractions import Fraction
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, split

from martwright.definitions import load_query_definition
from martwright.operators.constraints import require_constraints
from martwright.plans.load.job import load_export
from martwright.plans.load.screening import EXPORT_QUARANTINE
from martwright.plans.maintenance import incremental, queries
from martwright.plans.maintenance.corrections import CORRECTION_QUARANTINE
from martwright.plans.maintenance.denormalizing import denormalize
from martwright.plans.maintenance.feed import FEED_QUARANTINE
from martwright.plans.maintenance.quarterly import (
    QUARTERLY_SALES,
    store_quarterly_sales,
)
from martwright.plans.maintenance.renumbering import ORPHAN_LINES, id_map_name
from martwright.plans.maintenance.sampling import sample_customers
from martwright.schema import CUSTOMER, MART_TABLES, ORDER_DETAIL, PRODUCT
from martwright.sources.dataset import read_mart, read_mart_snapshot
from martwright.sources.export_files import HEADER, write_export_files
from martwright.sources.store import TableStore
from tests.datasets import SMALL_EXPORT
from tests.support import (
    assert_matches_sql,
    make_export_rows,
    collect_rows,
    settings,
    collect_sorted_rows,
    query_rows,
    write_dataset,
    write_text_files,
)

# Synthetic test data: Bo has a new address and repeats a purchase at a new price, Eli is a new
# customer, and the last two lines are invalid.
INCREMENTAL_EXPORT = make_export_rows(
    {
        "next.tsv": [
            "Bo Lund|9 New St|Lund|Sweden|North|Tea;Tea|Drinks;Drinks|Hot"
            "|3;3|1;1|20200105;20200105",
            "Eli|5 Yew Rd|Rome|Italy|South|Jam|Spreads|Sweet|10.2|4|20210601",
            "Fay|6 Far Rd|Lima|Peru|West|Jam|Spreads|Sweet|10.2|1|20210601",
            "Cut|off",
        ]
    }
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def loaded(spark, tmp_path, output):
    return load_export(
        spark, write_text_files(tmp_path / "first", SMALL_EXPORT), output
    )


def denormalize_order_lines(mart):
    """Inner-join order lines to customers and products, replacing the ids with their attributes."""
    lines_df = mart.attach(mart.order_detail, CUSTOMER, *CUSTOMER.values)
    return mart.attach(lines_df, PRODUCT, *PRODUCT.values).drop(
        "customer_id", "product_id"
    )


def test_incremental_load_is_atomic_and_idempotent(
    spark, tmp_path, loaded, output, monkeypatch
):
    export_path = write_text_files(tmp_path / "next", INCREMENTAL_EXPORT)

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "order_increment", raise_interrupted)
        incremental.load_export_incrementally(spark, export_path, output)
    assert TableStore(spark, output).tables == loaded.tables

    assert collect_sorted_rows(
        incremental.load_export_incrementally(spark, export_path, output)
    ) == [
        ("customer", 4, 1, 1, 5),
        ("order_detail", 8, 2, 0, 10),
        ("product", 4, 1, 0, 5),
    ]
    rerun_df = incremental.load_export_incrementally(spark, export_path, output)
    assert collect_rows(rerun_df.select("inserted", "updated")) == [(0, 0)] * 3
    require_constraints(read_mart(spark, output))
    assert collect_sorted_rows(
        TableStore(spark, output).read(EXPORT_QUARANTINE).drop("file_name")
    ) == [
        (4, 0, "unknown_country", "Peru"),
        (4, 1, "unknown_customer", "Fay"),
        (5, 0, "short_line", "Cut\toff"),
    ]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (queries.merge_export_customers, "change <> 'unchanged'"),
        (queries.merge_export_products, "is_new"),
        (queries.append_export_orders, "true"),
        (queries.incremental_export_load, "inserted + updated > 0"),
        (queries.load_order_feed, "outcome = 'inserted'"),
        (queries.apply_order_corrections, "change <> 'unchanged'"),
    ],
)
def test_job_is_idempotent(spark, awkward, output, job, changed):
    def collect_stored_rows():
        mart = read_mart(spark, output)
        return [
            collect_sorted_rows(mart[table])
            for table in (CUSTOMER, PRODUCT, ORDER_DETAIL)
        ]

    assert not job(spark, awkward, output).where(changed).isEmpty()
    first_run_rows = collect_stored_rows()
    assert job(spark, awkward, output).where(changed).isEmpty()
    assert collect_stored_rows() == first_run_rows


def test_every_feed_line_is_either_stored_or_quarantined(spark, awkward, output):
    outcomes = dict(
        collect_rows(queries.load_order_feed(spark, awkward, output).drop("deliveries"))
    )
    store = TableStore(spark, output)
    existing_ids = [row[0] for row in query_rows(awkward, "FROM mart_order_detail")]
    inserted_ids = [
        order_id for order_id, outcome in outcomes.items() if outcome == "inserted"
    ]
    assert sorted(row[0] for row in collect_rows(store.read("order_detail"))) == sorted(
        existing_ids + inserted_ids
    )
    assert collect_sorted_rows(
        store.read(FEED_QUARANTINE).select("order_id", "outcome")
    ) == sorted(entry for entry in outcomes.items() if entry[1] != "inserted")


def test_invalid_corrections_are_quarantined_once(spark, tmp_path, output):
    timestamp = "2025-01-01 00:00:00"
    corrections = [
        (1, timestamp, "delete", 1, None, None, None, None),
        (2, timestamp, "DELETE", 1, None, None, None, None),
        (3, timestamp, None, 1, 1, 1, "2024-01-01", 1),
        (4, timestamp, "delete", None, None, None, None, None),
        (5, timestamp, "upsert", 1, 1, 1, None, 1),
    ]
    dataset = write_dataset(tmp_path / "in", order_corrections=corrections * 2)
    for _ in range(2):
        queries.apply_order_corrections(spark, dataset, output)
    quarantine_df = TableStore(spark, output).read(CORRECTION_QUARANTINE)
    assert [row[0] for row in collect_sorted_rows(quarantine_df)] == [2, 3, 4, 5]


def test_refresh_rewrites_only_affected_quarter_partitions(spark, tmp_path, output):
    dataset = write_dataset(
        tmp_path / "in",
        mart_product=[(1, "Saw", "10", 1)],
        mart_order_detail=[(n, 7, 1, f"2024-{3 * n:02d}-01", n) for n in (1, 2, 3)],
        order_corrections=[
            (1, "2025-01-01 00:00:00", "upsert", 1, 7, 1, "2024-07-01", 5)
        ],
    )
    store = TableStore(spark, output)
    store_quarterly_sales(store, read_mart(spark, dataset))
    original_files = set(store.read(QUARTERLY_SALES).inputFiles())
    report_df = queries.refresh_quarterly_sales(spark, dataset, output)
    assert collect_sorted_rows(report_df) == [
        ("Q2", 2024, 7, 20, False),
        ("Q3", 2024, 7, 80, True),
    ]
    store.refresh()
    (unchanged_file,) = original_files & set(store.read(QUARTERLY_SALES).inputFiles())
    assert "/year=2024/quarter=Q2/" in unchanged_file


def test_incremental_refresh_matches_full_recomputation(spark, tmp_path, output):
    def make_upsert(correction_id, order_id, order_date):
        return (
            correction_id,
            f"2025-01-{correction_id:02d} 00:00:00",
            "upsert",
            order_id,
            7,
            1,
            order_date,
            5,
        )

    mart_tables = {
        "mart_product": [(1, "Saw", "10", 1)],
        "mart_order_detail": [(n, 7, 1, f"2024-{3 * n:02d}-01", n) for n in (1, 2, 3)],
    }
    batches = [
        [make_upsert(2, 1, "2024-07-01"), make_upsert(3, 9, "2024-08-01")],
        [
            make_upsert(4, 1, "2024-10-01"),
            (5, "2025-01-05 00:00:00", "delete", 2, *[None] * 4),
        ],
        [make_upsert(1, 2, "2024-01-01")],
    ]
    for batch_number, batch in enumerate(batches, start=1):
        batch_dataset = write_dataset(
            tmp_path / f"batch{batch_number}", **mart_tables, order_corrections=batch
        )
        cumulative_dataset = write_dataset(
            tmp_path / "all",
            **mart_tables,
            order_corrections=sum(batches[:batch_number], []),
        )
        report_df = queries.refresh_quarterly_sales(spark, batch_dataset, output).drop(
            "refreshed"
        )
        expected_sql = f"SELECT * EXCLUDE refreshed FROM ({load_query_definition('refresh_quarterly_sales')})"
        assert_matches_sql(report_df, cumulative_dataset, expected_sql)


def test_merge_jobs_preserve_each_others_quarantined_rows(spark, tmp_path, output):
    dataset = write_dataset(tmp_path / "in", export_lines=INCREMENTAL_EXPORT)
    queries.merge_export_customers(spark, dataset, output)
    queries.merge_export_products(spark, dataset, output)
    queries.append_export_orders(spark, dataset, output)
    assert collect_sorted_rows(
        TableStore(spark, output).read(EXPORT_QUARANTINE).groupBy("reason").count()
    ) == [
        ("unknown_category", 4),
        ("unknown_country", 3),
        ("unknown_customer", 4),
        ("unknown_product", 4),
    ]


def test_transitive_duplicates_are_merged_into_highest_id(spark, tmp_path, output):
    names = {1: "Anna", 2: "Annxy", 3: "ANNXYZZ", 4: "Anna", 5: "Ruth"}
    dataset = write_dataset(
        tmp_path / "in",
        mart_customer=[
            (n, name, "", f"{n == 4} Quay", "Oslo", 1) for n, name in names.items()
        ],
        mart_order_detail=[(n, n, 1, "2024-01-01", 1) for n in (1, 2, 4, 99)],
    )
    first_run_df = queries.consolidate_duplicate_customers(spark, dataset, output)
    unaffected_rows = [(4, 4, 1, 1), (5, 5, 0, 0)]
    assert collect_sorted_rows(first_run_df) == [
        (1, 3, 1, 0),
        (2, 3, 1, 0),
        (3, 3, 0, 2),
        *unaffected_rows,
    ]
    rerun_df = queries.consolidate_duplicate_customers(spark, dataset, output)
    assert collect_sorted_rows(rerun_df) == [(3, 3, 2, 2), *unaffected_rows]
    assert [
        row[1] for row in collect_sorted_rows(read_mart(spark, output).order_detail)
    ] == [3, 3, 4, 99]


def test_missing_dimension_rows_are_restored_once_with_original_ids(
    spark, tmp_path, output
):
    # Synthetic purchases: Bo and the axe match unambiguously; Cy and Di tie for one order line.
    purchases = [
        ("Bo Lund", "Saw", 1),
        ("Al", "Axe", 2),
        ("Cy", "Saw", 3),
        ("Di", "Saw", 3),
    ]
    records = [
        f"{customer}|Quay|Oslo|Ard|N|{product}|Tools|d|7|1|2024010{day}"
        for customer, product, day in purchases
    ]
    lines = [(1, 8, 1), (2, 1, 8), (3, 9, 1)]
    dataset = write_dataset(
        tmp_path / "in",
        export_lines=make_export_rows({"f.tsv": records}),
        mart_country=[(4, "Ard", 1)],
        mart_category=[(5, "Tools", "")],
        mart_customer=[(1, "Al", "", "", "", 4)],
        mart_product=[(1, "Saw", "5", 5)],
        mart_order_detail=[(*line, f"2024-01-0{line[0]}", 1) for line in lines],
    )
    ambiguous_row = ("customer", 9, 1, *[None] * 5, False)
    assert collect_sorted_rows(
        queries.restore_lost_dimension_rows(spark, dataset, output)
    ) == [
        ("customer", 8, 1, "Bo Lund", "Quay", "Oslo", None, 4, True),
        ambiguous_row,
        ("product", 8, 1, "Axe", None, None, 7, 5, True),
    ]
    assert collect_rows(
        queries.restore_lost_dimension_rows(spark, dataset, output)
    ) == [ambiguous_row]
    mart = read_mart(spark, output)
    assert collect_sorted_rows(mart.customer)[1:] == [
        (8, "Bo", "Lund", "Quay", "Oslo", 4)
    ]
    assert collect_sorted_rows(mart.product)[1:] == [(8, "Axe", 7, 5)]


def test_renumbering_preserves_customer_and_product_references(spark, awkward, output):
    for _ in range(2):
        queries.renumber_mart_keys(spark, awkward, output)
    store = TableStore(spark, output)
    original_mart = read_mart(spark, awkward)
    renumbered_mart = read_mart_snapshot(store)
    assert collect_sorted_rows(
        denormalize_order_lines(renumbered_mart)
    ) == collect_sorted_rows(denormalize_order_lines(original_mart))
    orphan_count = store.read(ORPHAN_LINES).count()
    assert (
        0
        < orphan_count
        == original_mart.order_detail.count() - renumbered_mart.order_detail.count()
    )
    for table in (CUSTOMER, PRODUCT):
        id_map = dict(collect_rows(store.read(id_map_name(table))))
        expected = sorted(
            (id_map[row[0]], *row[1:]) for row in collect_rows(original_mart[table])
        )
        assert collect_sorted_rows(renumbered_mart[table]) == expected


def test_denormalize_and_load_round_trip_preserves_order_lines(spark, tmp_path, loaded):
    export_df = denormalize(read_mart_snapshot(loaded), purchases_per_line=2)
    chunks = collect_sorted_rows(export_df.drop("line_text"))
    assert chunks == [(1, 1, 2), (2, 1, 2), (2, 2, 1), (3, 1, 2), (4, 1, 1)]
    write_export_files(export_df.repartition(3), str(tmp_path / "wide"))
    reloaded = load_export(
        spark, str(tmp_path / "wide"), str(tmp_path / "again"), strict=True
    )
    original_df, reloaded_df = (
        denormalize_order_lines(read_mart_snapshot(store)).drop("order_id")
        for store in (loaded, reloaded)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(reloaded_df)


def test_export_files_contain_header_and_verbatim_lines(spark, awkward, output):
    export_df = queries.denormalize_mart(spark, awkward, output)
    written_lines = []
    for file in Path(output).glob("part-*"):
        header, *lines, trailing_text = file.read_bytes().decode().split("\n")
        assert (header, trailing_text) == (HEADER, "")
        written_lines += lines
    assert sorted(written_lines) == sorted(row.line_text for row in export_df.collect())


def test_export_text_is_joined_after_shuffle_when_products_exceed_broadcast_threshold(
    spark, sample, shuffled_columns
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        export_df = queries.denormalize_mart(spark, sample)
    all_shuffled_columns = set().union(*shuffled_columns(export_df))
    assert "order_id" in all_shuffled_columns
    assert not all_shuffled_columns & {
        "product_category_description",
        "buf",
        "items",
        "line_text",
    }
    assert_matches_sql(export_df, sample, load_query_definition("denormalize_mart"))


def test_lines_with_unmatched_products_do_not_count_toward_chunk_size(spark, tmp_path):
    purchases = [(1, 9), (1, 1), (1, 2), (1, 1), (1, 1), (2, 9), (2, 1), (3, 9)]
    dataset = write_dataset(
        tmp_path,
        mart_region=[(1, "North")],
        mart_country=[(1, "Sweden", 1)],
        mart_customer=[(key, "Al", "", "", "", 1) for key in (1, 2, 3)],
        mart_category=[(1, "Tools", "")],
        mart_product=[(1, "Saw", "5", 1), (2, "Axe", "7", 9)],
        mart_order_detail=[
            (key, *ids, "2023-08-01", 1) for key, ids in enumerate(purchases)
        ],
    )
    export_df = denormalize(read_mart(spark, dataset), purchases_per_line=2)
    assert collect_sorted_rows(export_df.drop("line_text")) == [
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("broadcast_threshold", "passes"), [("10m", 3), ("6k", 4), (-1, 5)]
)
def test_denormalize_limits_order_line_scans(
    spark, sample, broadcast_threshold, passes
):
    mart = read_mart(spark, sample)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = mart.order_detail.mapInArrow(count_rows, mart.order_detail.schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        denormalize(mart.replacing(order_detail=lines_df))
    assert 0 < rows_read.value / mart.order_detail.count() <= passes


@pytest.mark.parametrize("broadcast_threshold", ["10m", -1])
def test_denormalize_drops_null_keys_and_keeps_duplicate_keys(
    spark, tmp_path, broadcast_threshold
):
    # Synthetic test data: null keys, a duplicate order line and a duplicate product.
    keys = [
        (1, 1, None),
        (2, None, 1),
        (3, None, None),
        (4, 1, 1),
        (4, 1, 1),
        (5, 1, 2),
        (6, 2, 1),
    ]
    dataset = write_dataset(
        tmp_path,
        mart_region=[(1, "North")],
        mart_country=[(1, "Sweden", 1)],
        mart_customer=[(key, "Al", "", "", "", 1) for key in (1, 2, None)],
        mart_category=[(1, "Tools", "")],
        mart_product=[
            (1, "Saw", "5", 1),
            *[(2, "Axe", "7", 1)] * 2,
            (None, "Awl", "9", 1),
        ],
        mart_order_detail=[(*ids, "2023-08-01", 1) for ids in keys],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        export_df = denormalize(read_mart(spark, dataset), purchases_per_line=2)
    products_df = export_df.withColumn("line_text", split("line_text", "\t")[5])
    # A long order history is joined to products twice, and each join doubles the rows of a
    # duplicate product.
    expected_chunks = [
        (1, 1, 2, "Saw;Saw"),
        (1, 2, 4, "Axe;Axe;Axe;Axe"),
        (2, 1, 1, "Saw"),
    ]
    assert collect_sorted_rows(products_df) == expected_chunks


def test_sampled_mart_contains_complete_customer_histories(spark, awkward, output):
    sampled_rows = queries.sample_mart_by_customer(spark, awkward, output).collect()
    country_sizes = dict(
        query_rows(awkward, "SELECT country_id, count(*) FROM mart_customer GROUP BY 1")
    )
    quotas = {
        country: ceil(Fraction(size, 10)) for country, size in country_sizes.items()
    }
    assert Counter(row.country_id for row in sampled_rows) == quotas
    assert all(
        row.weight == country_sizes[row.country_id] / quotas[row.country_id]
        for row in sampled_rows
    )
    line_counts = Counter(
        line[1] for line in query_rows(awkward, "FROM mart_order_detail")
    )
    assert all(row.line_count == line_counts[row.customer_id] for row in sampled_rows)

    expected_sql = {
        "customer": f"FROM mart_customer WHERE customer_id IN {[r[0] for r in sampled_rows]}"
    }
    for table_name, source_table, filter_table, join_key in (
        ("order_detail", "mart_order_detail", "customer", "customer_id"),
        ("product", "mart_product", "order_detail", "product_id"),
        ("product_category", "mart_category", "product", "product_category_id"),
        ("country", "mart_country", "customer", "country_id"),
        ("region", "mart_region", "country", "region_id"),
    ):
        expected_sql[table_name] = (
            f"FROM {source_table} SEMI JOIN ({expected_sql[filter_table]}) USING ({join_key})"
        )
    for table in MART_TABLES:
        assert_matches_sql(
            read_mart(spark, output)[table], awkward, expected_sql[table.name]
        )


def test_sampling_is_deterministic_per_seed_and_unbiased_by_id(spark, sample):
    customers_df = read_mart(spark, sample).customer

    def sample_ids(df, seed):
        return {
            row.customer_id
            for row in sample_customers(df, Fraction(1, 4), seed).collect()
        }

    sampled_ids = sample_ids(customers_df, 0)
    assert sampled_ids == sample_ids(
        customers_df.orderBy(desc("city")).repartition(5), 0
    )
    assert (
        0.15 < len(sampled_ids & sample_ids(customers_df, 1)) / len(sampled_ids) < 0.35
    )
    all_ids = sorted(row.customer_id for row in customers_df.collect())
    assert (
        0.4
        < len(sampled_ids & set(all_ids[: len(all_ids) // 2])) / len(sampled_ids)
        < 0.6
    )
