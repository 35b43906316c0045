"""Emit alerts when incoming comments match saved searches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.search.saved import (
    MAX_BROADCAST_BYTES,
    match_parsed_searches,
    parse_searches,
)
from forumlake.sources.dumps import Dumps
from forumlake.sources.records import COMMENTS, read_records
from forumlake.storage.scratch import materialize, temporary_folder
from forumlake.streaming.job import StreamJob
from forumlake.streaming.sinks import AppendTable
from forumlake.tables import LONG, STRING, struct_of

_ALERT_SCHEMA = struct_of({"search_id": LONG, "comment_id": STRING})


class SearchAlerts(StreamJob):
    """Emits one alert per `(search_id, comment_id)` if any version of the comment matches.

    Only emitted alerts are kept as state; processed comments are not tracked.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self._alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            compact=lambda df: df,
            key="comment_id",
        )

    def start(
        self,
        lines: DataFrame,
        searches: DataFrame,
        stop_words: Collection[str],
        *,
        most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> StreamingQuery:
        """Start matching a stream of dump lines. Searches too large to broadcast are shuffled."""
        queries = parse_searches(searches, stop_words)

        def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
            # Each version of a comment must be matched independently.
            versions = batch_df.withColumn("version", F.xxhash64("text"))
            hits = match_parsed_searches(
                versions, queries, stop_words, most_broadcast_bytes
            )
            with temporary_folder(self.spark, "alerts") as folder:
                hits = materialize(
                    hits.select(*_ALERT_SCHEMA.names).distinct(), f"{folder}/hits"
                )
                existing = self._alerts.read_matching(hits, before=batch_id)
                self._alerts.commit(
                    batch_id, hits.join(existing, _ALERT_SCHEMA.names, "left_anti")
                )

        comments = read_records(Dumps.from_lines(lines), COMMENTS).select("id", "text")
        return self._start(comments.writeStream.foreachBatch(emit_alerts))

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()
