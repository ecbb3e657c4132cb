"""Read file streams and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablekeeper.session import session_settings, temporary_steps
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import Transaction, TableStore

# Aggregation state never expires and would outgrow the executor heap, so use RocksDB with changelog checkpointing.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing folder that is scanned recursively. Files must be complete when they arrive.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling the folder. Without one, it
    processes the available files and stops, and can be restarted later.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    @property
    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream incoming Parquet files using the table's declared schema."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.schema(SCHEMAS[table]).parquet(str(self.folder))


def start(
    store: TableStore,
    name: str,
    feed: Feed,
    stream: DataFrame,
    apply: Callable[[DataFrame, Transaction], None],
    aggregated: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply`` and commits its writes.

    The batch ID is committed in the same transaction, so a batch that Spark replays after a restart is skipped.
    An ``aggregated`` stream runs in update mode, so its batches contain only the groups that changed.
    """
    checkpoint = get_checkpoint_folder(store, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(store.spark), store.change(
            f"stream {name}, batch {batch_id}"
        ) as txn:
            if batch_id > txn.marks.get(checkpoint, -1):
                txn.marks[checkpoint] = batch_id
                apply(batch_df, txn)
            elif aggregated:
                # Force evaluation, since Spark only updates the state store when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update" if aggregated else "append")
        .option("checkpointLocation", checkpoint)
        .trigger(**feed.trigger)
    )
    with session_settings(store.spark, _ROCKSDB_STATE_CONF if aggregated else {}):
        return writer.start()


def get_checkpoint_folder(store: TableStore, name: str) -> str:
    """Return the checkpoint location from which a stream resumes after a restart."""
    return f"{store.root}/_streams/{name}"
