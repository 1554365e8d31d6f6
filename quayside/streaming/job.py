"""Base class for streaming jobs that write micro-batches to tables exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.loads import STREAM_PREFIX
from quayside.runtime import default_settings, materialize, temporary_results
from quayside.sources.tables import Database

# Keys are never evicted, so keep the state on disk instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that writes each micro-batch to its target tables.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. That ID forms the
    batch label, which each table commits only once, so no rows are lost or duplicated. The
    checkpoint is stored in the database directory, because batch IDs are only valid with it.
    """

    def __init__(self, database: Database, name: str):
        self.spark = database.spark
        self.checkpoint = f"{database.location}/_checkpoints/{name}"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations, which run in update mode."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(self.spark):
            # Evaluating the micro-batch updates the state, so do it exactly once, even on replay.
            self.apply(
                materialize(batch_df, "micro-batch"), f"{STREAM_PREFIX}{batch_id}"
            )
