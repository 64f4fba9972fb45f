"""Streaming jobs for incoming export files. Both accept text files or numbered export lines."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martwright.concurrency import run_concurrently
from martwright.mart import Mart
from martwright.operators.joins import join_lookup
from martwright.operators.lookups import get_max_id, stored_name
from martwright.operators.ordering import with_dense_ids
from martwright.plans.load.screening import (
    EXPORT_QUARANTINE,
    validate_items,
    find_line_errors,
)
from martwright.schema import CUSTOMER
from martwright.sources.export import SOURCE_ORDER
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles, TableStore
from martwright.streaming.inputs import batch_to_export
from martwright.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Append valid purchases to a typed table; quarantine truncated lines and invalid purchases."""

    name = "purchases"

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        export = batch_to_export(batch, self.spark)
        purchases = export.purchases(optional=["product_unit_price"])
        validation = validate_items(purchases, "bad_quantity", "bad_date")
        valid_purchases = validation.accepted.select(
            *SOURCE_ORDER,
            col("name").alias("customer_name"),
            "product_name",
            "order_date",
            "quantity_ordered",
            col("product_unit_price").alias("unit_price"),
        )
        errors = find_line_errors(export).unionByName(validation.faults)
        return run_concurrently(
            self.spark,
            partial(self.store.stage_append, self.name, valid_purchases),
            partial(self.store.stage_append, EXPORT_QUARANTINE, errors),
        )


class CustomerKeys(StreamJob):
    """Maintain a lookup table from each exported customer name to a stable surrogate key.

    Names that exist in the mart reuse its ids. Others are assigned the next available ids. The
    mart is queried only for names not seen in an earlier batch.
    """

    name = "customer_keys"
    LAST_ID = "last_customer_key"

    def __init__(self, store: TableStore, mart: Mart) -> None:
        super().__init__(store)
        self.customers = mart.customer

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        records = batch_to_export(batch, self.spark).records()
        name_counts = materialize(
            records.groupBy("name").agg(count("*").alias("record_count"))
        )
        if self.name not in self.store:
            return [
                self.store.stage_merge(
                    self.name, self._admit(name_counts), name_counts.select("name")
                )
            ]
        existing_entries = materialize(
            self.store.read_keys(self.name, name_counts.select("name"))
        )
        upserts = (
            existing_entries.join(name_counts.toDF("name", "more"), "name")
            .withColumn("record_count", col("record_count") + col("more"))
            .drop("more")
        )
        unseen_names = materialize(
            name_counts.join(existing_entries, "name", "left_anti")
        )
        if not unseen_names.isEmpty():
            upserts = upserts.unionByName(self._admit(unseen_names))
        return [self.store.stage_merge(self.name, upserts, name_counts.select("name"))]

    @cached_property
    def _highest_stored_id(self) -> int:
        """The maximum stored id, read once per run as the mart may have grown between runs."""
        ids = self.customers.select("customer_id")
        has_last_id = self.LAST_ID in self.store.notes
        return get_max_id(
            CUSTOMER, ids if has_last_id else self._with_stored(self.name, ids)
        )

    def _admit(self, unseen_names: DataFrame) -> DataFrame:
        """Build lookup entries for unseen names, assigning new ids to those not in the mart."""
        customer_names = self.customers.select(stored_name(CUSTOMER), "customer_id")
        stored_ids = (
            join_lookup(
                customer_names, unseen_names.select("name"), "name", "left_semi"
            )
            .groupBy("name")
            .agg(F.max("customer_id").alias("customer_id"))
        )
        is_new = col("customer_id").isNull().alias("is_new")
        joined = unseen_names.join(stored_ids, "name", "left")
        entries = materialize(
            joined.select("name", "customer_id", is_new, "record_count")
        )
        new_customers = entries.where("is_new").drop("customer_id")
        last_id = self._highest_stored_id
        last_id = max(last_id, self.store.notes.get(self.LAST_ID, last_id))
        self.notes[self.LAST_ID] = last_id + new_customers.count()
        new_entries = with_dense_ids(
            new_customers, "customer_id", ["name"], after=last_id
        )
        return entries.where("NOT is_new").unionByName(new_entries)
