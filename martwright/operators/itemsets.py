"""Frequent itemset mining with exact support counts.

A basket is the set of products that one customer bought on one day. An itemset cannot be more
frequent than its subsets (the Apriori property), so each pass extends only frequent itemsets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from martwright.operators.cooccurrence import count_pairs
from martwright.operators.frames import union_all, with_columns_evaluated_once
from martwright.operators.joins import join_lookup
from martwright.operators.ordering import with_dense_ids
from martwright.sources.scratch import materialize

BASKET_KEY = ("customer_id", "order_date")


@dataclass(frozen=True)
class Baskets:
    """Baskets pruned to the products found in at least ``threshold`` of the ``total`` baskets.

    With a minimum support of 1/k, the number of frequent products is at most k times the mean
    basket size. This bounds the size of every array, however many lines a basket has.

    ``frequent_products`` holds each product's ``baskets`` count and ``item`` id, rarest first.
    An itemset is counted under its lowest item id, so best sellers do not cause skew.
    """

    total: int
    threshold: int
    frequent_products: DataFrame
    contents: DataFrame

    @classmethod
    def of(
        cls, lines_df: DataFrame, min_baskets: int, min_support: Fraction
    ) -> Baskets:
        """Build baskets from lines with a positive quantity. Products must meet both minimums."""
        purchases_df = lines_df.where(col("quantity_ordered") > 0)
        basket_items_df = materialize(
            purchases_df.select(*BASKET_KEY, "product_id").distinct()
        )
        total = basket_items_df.select(*BASKET_KEY).distinct().count()
        threshold = max(min_baskets, ceil(total * min_support), 1)
        counts_df = basket_items_df.groupBy("product_id").agg(
            count("*").alias("baskets")
        )
        frequent_df = counts_df.where(col("baskets") >= threshold)
        indexed_df = with_dense_ids(
            frequent_df, "item", ["baskets", "product_id"], after=-1
        )
        contents_df = (
            join_lookup(basket_items_df, indexed_df, "product_id")
            .groupBy(*BASKET_KEY)
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items")
        )
        return cls(total, threshold, indexed_df, contents_df)

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair ``item`` < ``other_item`` with its ``baskets`` count."""
        return count_pairs(
            self.contents, self.frequent_products.count(), self.threshold
        )

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets of three or more sorted ``product_ids``, with ``baskets`` counts.

        Itemsets grow by one product per pass. Each occurrence tracks its candidate extensions in
        ``options``: the higher item ids in its basket that form a frequent pair with every member.
        """
        # Baskets with fewer than three items cannot contribute, so skip them even for pair counts.
        large_baskets = replace(
            self, contents=materialize(self.contents.where(size("items") > 2))
        )
        products_df = materialize(
            large_baskets.frequent_pairs()
            .groupBy("item")
            .agg(collect_list("other_item").alias("partners"))
            .join(self.frequent_products.drop("baskets"), "item", "right")
        )
        empty_itemsets_df = large_baskets.contents.select(
            array().cast("array<long>").alias("product_ids"),
            col("items").alias("options"),
            lit(1).alias("baskets"),
        )
        singletons_df = _extend_itemsets(empty_itemsets_df, products_df).where(
            size("options") > 1
        )
        occurrences_df = _extend_itemsets(singletons_df, products_df)
        level_dfs = []
        while not level_dfs or not level_dfs[-1].isEmpty():
            grouped_candidates = _extend_itemsets(occurrences_df, products_df).groupBy(
                "product_ids", "options"
            )
            occurrences_df = materialize(grouped_candidates.agg(_sum_baskets()))
            support_df = occurrences_df.groupBy("product_ids").agg(_sum_baskets())
            level_dfs.append(
                materialize(support_df.where(col("baskets") >= self.threshold))
            )
            occurrences_df = join_lookup(
                occurrences_df, level_dfs[-1], "product_ids", "left_semi"
            )
        return union_all(level_dfs)


def _sum_baskets() -> Column:
    return F.sum("baskets").alias("baskets")


def _extend_itemsets(occurrences_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Extend each occurrence with each candidate in ``options`` and prune the remaining ones."""
    extended_df = join_lookup(
        occurrences_df.withColumn("item", explode("options")), products_df, "item"
    )
    remaining = coalesce(array_intersect("options", "partners"), array())
    return with_columns_evaluated_once(extended_df, remaining=remaining).select(
        sort_array(array_append("product_ids", col("product_id"))).alias("product_ids"),
        col("remaining").alias("options"),
        "baskets",
    )
