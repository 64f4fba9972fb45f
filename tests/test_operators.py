"""Tests comparing the generic operators with brute-force implementations on skewed input."""

from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, groupby
from random import Random
from statistics import median

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from martwright.operators import cooccurrence, itemsets, joins
from martwright.operators.components import connected_components
from martwright.operators.edit_distance import similar_texts
from martwright.operators.joins import join_lookup
from martwright.operators.lists import explode_lists, item_count
from martwright.operators.lookups import with_required_ids
from martwright.operators.medians import exact_medians
from martwright.operators.ordering import (
    collapse_runs,
    with_dense_ids,
    with_ranks,
    with_running_totals,
)
from martwright.plans.identity.duplicates import find_similar_name_pairs
from martwright.schema import CUSTOMER, ORDER_DETAIL, REGION
from martwright.sources.scratch import scratch_scope
from tests.support import create_df, collect_rows, settings, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one group and one value account for most rows."""
    rng = Random(0)
    rows = [
        (
            row_id,
            rng.choice([7, 7, rng.randrange(15)]),
            rng.choice([5] * 8 + [-1, 2, 9]),
        )
        for row_id in rng.sample(range(10_000), 600)
    ]
    return create_df(spark, rows, "id long, team long, value long")


def test_explode_lists_truncates_to_shortest_and_keeps_empty_items(spark):
    rows = [(1, "a;;c;", "1;2;3;4;5", "x"), (2, "", "", "x;y")]
    delimited_df = create_df(spark, rows, "k int, a string, b string, c string")
    assert collect_rows(
        explode_lists(delimited_df, ["a", "b"], keep=["k"], optional=["c"])
    ) == [
        (1, 1, "a", "1", "x"),
        (1, 2, "", "2", None),
        (1, 3, "c", "3", None),
        (1, 4, "", "4", None),
        (2, 1, "", "", "x"),
    ]
    assert collect_rows(delimited_df.select(item_count("a"))) == [(4,), (1,)]


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_dense_ids_follow_sort_order_for_any_partition_count(spark, skewed, partitions):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (row[1], -row[0]))
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered_df = with_dense_ids(
            skewed, "number", ["team", desc("id")], after=1 << 40
        )
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(sorted_rows, (1 << 40) + 1)
    ]


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_match_window_function(skewed, group):
    window = Window.partitionBy(*group).orderBy("id")
    expected_df = skewed.select(
        "*", row_number().over(window), F.sum("value").over(window)
    )
    totals_df = with_running_totals(
        skewed, group, ["id"], number=lit(1), total=col("value")
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_ranks_match_window_function_when_ties_span_range_partitions(skewed, group):
    expected_df = skewed.select(
        "*", rank().over(Window.partitionBy(*group).orderBy("value"))
    )
    ranked_df = with_ranks(skewed, "rank", group, col("value"), "id")
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("value", ["value", "CAST(id > 9000 AS BIGINT)"])
def test_runs_are_merged_across_range_partitions(skewed, value):
    df = skewed.withColumn("value", expr(value))
    expected = []
    sorted_rows = collect_sorted_rows(df.select("team", "id", "value"))
    for team, team_rows in groupby(sorted_rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(team_rows, lambda row: row[2])]
        for run_number, run in enumerate(runs, start=1):
            expected.append(
                (
                    team,
                    run_number,
                    run[0][2],
                    (run[0][1],),
                    len(run),
                    run_number == len(runs),
                )
            )
    assert (
        collect_sorted_rows(collapse_runs(df, ["team"], ["id"], ["value"])) == expected
    )


def test_medians_are_exact(spark):
    rng = Random(1)
    groups = {key: [rng.randrange(6) for _ in range(key)] for key in range(1, 30)}
    df = create_df(
        spark, [(key, v) for key in groups for v in groups[key]], "key long, v long"
    )
    medians = dict(collect_rows(exact_medians(df, "key", "v", "median")))
    assert medians == {key: median(values) for key, values in groups.items()}


@pytest.fixture
def hot_rows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN -1 WHEN id % 97 > 0 THEN id % 500 END"
    return spark.range(60_000, numPartitions=20).select(expr(key_expr).alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_rows, how):
    lookup_df = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    salted_df = join_lookup(hot_rows, lookup_df, "key", how)
    assert Counter(collect_rows(salted_df)) == Counter(
        collect_rows(hot_rows.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, hot_rows):
    joined_df = join_lookup(hot_rows, spark.range(400).toDF("key"), "key")
    partition_ids_df = joined_df.withColumn("task", spark_partition_id())
    partitions_per_key = dict(
        collect_rows(partition_ids_df.groupBy("key").agg(count_distinct("task")))
    )
    assert partitions_per_key[7] >= 3
    assert partitions_per_key[8] == 1


def test_results_are_unchanged_after_shuffle_file_loss(spark, hot_rows, skewed):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(map_output_tracker.shuffleStatuses().keys().mkString(" ").split())

    for result_df in (
        join_lookup(hot_rows.repartition(9), spark.range(400).toDF("key"), "key"),
        with_running_totals(skewed, ["team"], ["id"], total=col("value")),
    ):
        existing_shuffle_ids = get_shuffle_ids()
        expected = Counter(collect_rows(result_df))
        new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
        assert new_shuffle_ids
        for shuffle_id in new_shuffle_ids:
            map_output_tracker.unregisterMapOutput(int(shuffle_id), 0, block_manager_id)
        assert Counter(collect_rows(result_df)) == expected


def test_required_id_lookup_raises_on_unmatched_name(spark):
    regions_df = create_df(spark, [(1, "North"), (5, "North")], REGION.schema)
    matched_df, unmatched_df = (
        create_df(spark, [(name,)], "region string") for name in ("North", "north")
    )
    assert collect_rows(with_required_ids(matched_df, REGION, regions_df)) == [
        ("North", 5)
    ]
    with pytest.raises(PySparkException, match="no region is named 'north'"):
        with_required_ids(unmatched_df, REGION, regions_df).collect()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("crowded", [1000, 3, 0])
def test_similar_texts_returns_exactly_the_pairs_within_edit_distance_two(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr("martwright.operators.edit_distance.CROWDED", crowded)
    rng, alphabet = Random(2), "abé\N{GRINNING FACE}"
    texts = set()
    for length in [0, 1, 2, 3, 4, 5, 6, 7, 9, 11, 14, 19, 23, 60]:
        original = rng.choices(alphabet, k=length)
        for _ in range(20):
            edited = list(original)
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(edited))
                edited[position : position + rng.randint(0, 1)] = rng.choice(
                    ["", *alphabet]
                )
            texts.add("".join(edited))
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    )
    df = create_df(
        spark, [(1, text) for text in texts] * 2 + [(2, "ab")], "block int, text string"
    )
    matches = collect_rows(similar_texts(df, ["block"], "text"))
    assert sorted((*sorted(row[1:3]), row[3]) for row in matches) == [
        pair for pair in distances if pair[2] <= 2
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(3).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        *[(-1, -2), (-2, -3), (-3, -1), (-2, -1), (42, 42)],
    ]
    roots = collect_sorted_rows(
        connected_components(create_df(spark, edges, "a long, b long"))
    )
    assert roots == [
        (-2, -3),
        (-1, -3),
        *((node, 100) for node in range(101, 200)),
        *((node, 500) for node in [*range(501, 700), 999]),
    ]


def build_baskets(spark, baskets, min_support):
    lines = [
        (0, customer, product, date(2024, 1, 1), quantity)
        for customer, basket in enumerate(baskets)
        for product, quantity in [
            *((product, 1) for product in basket),
            (basket[0], 2),
            (9999, 0),
        ]
    ]
    return itemsets.Baskets.of(
        create_df(spark, lines, ORDER_DETAIL.schema), min_support, Fraction(0)
    )


@pytest.mark.parametrize(
    ("preferred_lanes", "counters"), [(2, 10**6), (32, 10**6), (2, 20_000)]
)
def test_pair_counts_are_independent_of_partitioning(
    spark, monkeypatch, preferred_lanes, counters
):
    monkeypatch.setattr(cooccurrence, "PREFERRED_LANES", preferred_lanes)
    monkeypatch.setattr(cooccurrence, "COUNTERS_PER_TASK", counters)
    monkeypatch.setattr(cooccurrence, "INCREMENTS_PER_STEP", 1000)
    rng = Random(4)
    sizes = [
        400,
        390,
        300,
        290,
        280,
        100,
        60,
        40,
        *[rng.randint(1, 6) for _ in range(300)],
    ]
    baskets = [sorted(rng.sample(range(400), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    baskets_df = create_df(spark, zip(baskets), "items array<long>").repartition(4)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert (
            collect_sorted_rows(cooccurrence.count_pairs(baskets_df, 400, at_least=5))
            == expected
        )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = Random(5)
    baskets = [sorted(rng.sample(range(10), rng.randint(1, 8))) for _ in range(80)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(3, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert (
        sorted(collect_rows(build_baskets(spark, baskets, 5).frequent_sets()))
        == expected
    )


def test_pairs_for_skewed_name_are_balanced_across_partitions(spark):
    same_name_customers = [
        (customer_id, "Cash", "Customer", "", "Oslo", 1) for customer_id in range(1500)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        pairs_df = find_similar_name_pairs(
            create_df(spark, same_name_customers, CUSTOMER.schema)
        )
        partition_sizes = [
            row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1500 * 1499 // 2
    assert max(partition_sizes) <= 1.5 * sum(partition_sizes) / 16


def test_hot_key_detection_runs_once_per_table_and_scope(spark, skewed, monkeypatch):
    calls, original_hot_keys = [], joins.hot_keys
    monkeypatch.setattr(
        joins, "hot_keys", lambda *args: calls.append(args) or original_hot_keys(*args)
    )
    join_key = skewed.columns[1]
    lookup_df = spark.range(15).toDF(join_key)
    for scope_count in (1, 2):
        with scratch_scope():
            assert [
                join_lookup(skewed, lookup_df, join_key).count() for _ in range(2)
            ] == [600, 600]
        assert len(calls) == scope_count


def test_cached_key_counts_provide_hot_keys_and_skip_detection(
    spark, skewed, monkeypatch
):
    counts_df = skewed.groupBy("team").count()
    assert [
        row.team for row in joins.hot_keys(counts_df, ["team"], "count").collect()
    ] == [7]
    with scratch_scope():
        joins.cache_key_counts(skewed, ["team"], counts_df, "count")
        monkeypatch.setattr(
            joins, "hot_keys", lambda *_: pytest.fail("the rows were probed")
        )
        assert join_lookup(skewed, spark.range(15).toDF("team"), "team").count() == 600
