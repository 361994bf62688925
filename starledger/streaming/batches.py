"""Shared startup, checkpoint recovery and state store configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starledger.session import session_settings
from starledger.sources.folders import reserve_dataset_path

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Late data is always accepted, so state is never evicted. RocksDB lets it grow beyond available memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoint and outputs in ``<folder>/<name>``."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = reserve_dataset_path(spark, folder, self.name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the outputs. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` by default.

        ``state_partitions`` cannot change after the first run, so size it for expected state growth. It defaults
        to the session's shuffle partitions, or to one per core in a local session where that setting is unset.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        sc = self.spark.sparkContext
        if (
            not state_partitions
            and not self.spark.conf.get(_SHUFFLE_PARTITIONS, None)
            and sc._jsc.isLocal()
        ):
            state_partitions = sc.defaultParallelism
        partition_settings = (
            {_SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
        )
        with session_settings(self.spark, _STATE_SETTINGS | partition_settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse and unpersist it on exit. Lost blocks are recomputed from the streaming source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
