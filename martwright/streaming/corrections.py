"""Apply a stream of out-of-order upserts and deletes to the stored order lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from martwright.concurrency import run_concurrently
from martwright.plans.maintenance.corrections import (
    DELETE,
    PRECEDENCE_COLUMNS,
    stage_corrected_lines,
    stage_unusable,
    get_latest_corrections,
)
from martwright.schema import ORDER_DETAIL
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles
from martwright.streaming.job import StreamJob


class OrderCorrections(StreamJob):
    """Merge each batch of corrections into the store's order line table.

    The latest correction for each line is retained, with deletes as tombstones, so that an older
    correction that arrives late can neither overwrite nor reinsert the line.
    """

    name = "applied_corrections"

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        corrections = materialize(batch, self.spark)
        changes = materialize(
            self._new_winners(materialize(get_latest_corrections(corrections)))
        )
        return run_concurrently(
            self.spark,
            partial(stage_corrected_lines, self.store, changes),
            partial(
                self.store.stage_merge, self.name, changes, changes.select("order_id")
            ),
            partial(stage_unusable, self.store, corrections),
        )

    def result(self) -> DataFrame:
        """Return each corrected line's latest correction, final values and whether it pre-existed."""
        is_deleted = col("change_kind") == DELETE
        return self.store.read(self.name).select(
            "order_id",
            "correction_id",
            "was_stored",
            is_deleted.alias("is_deleted"),
            *(
                when(~is_deleted, col(column)).alias(column)
                for column in ORDER_DETAIL.values
            ),
        )

    def _new_winners(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that supersede the correction applied to their line, if any."""
        order_ids = candidates.select("order_id")
        existing_lines = self.store.read_keys(ORDER_DETAIL.name, order_ids)
        stored_flags = existing_lines.select("order_id", lit(True).alias("was_stored"))
        changes = candidates.join(stored_flags, "order_id", "left").fillna(
            False, ["was_stored"]
        )
        if self.name not in self.store:
            return changes
        precedence = struct(*PRECEDENCE_COLUMNS)
        applied = self.store.read_keys(self.name, order_ids).select(
            "order_id", precedence.alias("applied"), col("was_stored").alias("at_first")
        )
        return (
            changes.join(applied, "order_id", "left")
            .where(col("applied").isNull() | (precedence > col("applied")))
            .withColumn("was_stored", coalesce("at_first", "was_stored"))
            .select(changes.columns)
        )
