"""Incrementally sessionize an out-of-order comment stream by author.

A late comment can merge two existing sessions, so no session is ever final. Spark's session windows
would have to run in complete mode and rewrite all sessions in every batch. Instead, each batch
reads only the stored sessions it could affect and writes only the changes. Sessions are partitioned
and sorted by author, so even a very late comment only scans the files and pages for its author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.analytics.sessions import (
    DEFAULT_GAP_SECONDS,
    SESSION_SCHEMA,
    merge_spans,
    assign_session_starts,
    spans,
)
from forumlake.operators.frames import union_all
from forumlake.storage.scratch import materialize_measured, temporary_folder
from forumlake.streaming.job import StreamJob
from forumlake.streaming.sinks import UpsertTable


class AuthorSessions(StreamJob):
    """Sessions per named author, split by more than `gap` seconds of inactivity."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap: int = DEFAULT_GAP_SECONDS,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._gap = gap
        self._sessions = UpsertTable(
            spark,
            f"{folder}/sessions",
            SESSION_SCHEMA,
            ["author", "start_utc"],
            found_by="author",
        )

    def start(self, comments: DataFrame) -> StreamingQuery:
        """Start the query on a stream of comments."""
        events = comments.select("author", "score", "created_utc")
        return self._start(events.writeStream.foreachBatch(self._merge))

    def read(self) -> DataFrame:
        """Return all sessions as of the last committed batch, including open ones."""
        return self._sessions.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark, "sessions") as folder:
            new_spans, metrics = materialize_measured(
                spans(batch_df, self._gap),
                f"{folder}/spans",
                earliest=F.min("start_utc"),
            )
            candidate_sessions = self._within_reach(
                new_spans, metrics["earliest"] or 0, batch_id
            )
            all_spans = union_all(
                [new_spans, candidate_sessions.withColumn("is_stored", F.lit(True))]
            )
            self._sessions.commit(
                batch_id, _changes(assign_session_starts(all_spans, self._gap))
            )

    def _within_reach(
        self, new_spans: DataFrame, min_start_utc: int, batch_id: int
    ) -> DataFrame:
        """Return stored sessions within `gap` of the time range of their author's new spans."""
        author_bounds = new_spans.groupBy(F.col("author").alias("who")).agg(
            (F.min("start_utc") - self._gap).alias("since"),
            (F.max("end_utc") + self._gap).alias("until"),
        )
        overlaps_bounds = (
            (F.col("author") == F.col("who"))
            & (F.col("end_utc") >= F.col("since"))
            & (F.col("start_utc") <= F.col("until"))
        )

        # A session's end time never decreases, so if one version matches, later versions do too.
        def filter_overlapping(versions: DataFrame) -> DataFrame:
            recent_versions = versions.where(
                F.col("end_utc") >= min_start_utc - self._gap
            )
            return recent_versions.join(author_bounds, overlaps_bounds, "left_semi")

        return self._sessions.read(
            before=batch_id, narrow=filter_overlapping, matching=new_spans
        )


def _changes(sessionized_df: DataFrame) -> DataFrame:
    """Return the merged sessions, plus a tombstone for each stored one whose start moved earlier."""
    is_superseded = F.col("is_stored") & (F.col("start_utc") != F.col("session_start"))
    tombstone_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    start = F.when(F.col("is_removed"), F.col("start_utc")).otherwise(
        F.col("session_start")
    )
    keyed_df = sessionized_df.withColumn(
        "is_removed", F.explode(tombstone_flags)
    ).withColumn("session_start", start)
    return merge_spans(keyed_df, "is_removed")
