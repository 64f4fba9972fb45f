"""Apply a stream's micro-batches to a table store with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableFiles, TableStore

# State never expires, so keep it on disk instead of the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in a store.

    Spark may replay the last batch from its checkpoint on restart. The job commits the batch id
    together with its tables, so it can detect whether a replayed batch was already applied.
    """

    # Name of the job's main table, its checkpoint and the metadata key for its last batch id.
    name: str

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark
        # Metadata set by :meth:`fold`, committed together with the staged tables.
        self.notes: dict[str, object] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any stateful transformations, whose state Spark keeps between batches."""
        return stream

    @abstractmethod
    def fold(self, batch: DataFrame) -> list[TableFiles]:
        """Process one batch of the prepared stream and stage the updated tables."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.store.read(self.name)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the job running.
        """
        checkpoint = f"checkpoints/{self.name}"
        if self.name in self.store.notes and not self.store.folder.has(checkpoint):
            raise RuntimeError(
                f"cannot resume without {self.store.folder / checkpoint}"
            )
        with _START_LOCK, _temporary_defaults(self.spark, STATE_SETTINGS):
            return (
                self.prepare(stream)
                .writeStream.outputMode("update")
                .foreachBatch(self._apply)
                .option("checkpointLocation", self.store.folder / checkpoint)
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        if self.name not in self.store.notes:
            # No file has arrived yet. Commit an empty batch to initialize the tables.
            self._commit(
                self.spark.createDataFrame([], self.prepare(stream).schema), -1
            )
        return self.result()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.refresh()
        if batch_id > self.store.notes.get(self.name, -1):
            self._commit(batch, batch_id)
        else:
            # This batch is already committed, but it must still run to update Spark's state store.
            batch.write.format("noop").mode("append").save()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            staged = self.fold(batch)
            self.store.commit(*staged, notes={**self.notes, self.name: batch_id})

    def _with_stored(
        self, table: str, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Union ``df`` with a stored table, if it exists, reading only ``keys`` when given."""
        if table not in self.store:
            return df
        stored = (
            self.store.read(table)
            if keys is None
            else self.store.read_keys(table, keys)
        )
        return df.union(stored.select(df.columns))


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings missing from the session, so a starting query can copy them."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
