"""Shared checkpoint, trigger and state store configuration for streaming jobs."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late records must never be dropped, so state can't expire and has to be stored off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming job that stores its checkpoint and tables in one folder.

    Restarting a job with the same folder resumes it without data loss or duplicates.

    Args:
        interval: The processing-time trigger interval, such as `1 minute`. If omitted, the job
            processes all available input and then stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        # A query copies the session config at startup, so these settings can be unset afterwards.
        with _START_LOCK:
            unset_keys = [
                key
                for key in _STATE_STORE_CONFIG
                if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, _STATE_STORE_CONFIG[key])
                return writer.trigger(**self._trigger).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
