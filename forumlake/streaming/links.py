"""Join streaming comments to streaming submissions, regardless of arrival order.

A submission can arrive arbitrarily late, so a stream-stream join could not use a watermark. It
would keep every comment in state indefinitely and skew large threads into single state partitions.
This job stores its state in two narrow tables instead, and each batch reads only the rows for its
own threads. Comments that match immediately are never added to state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.functions.times import known_time
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.keys import exclude_stored_keys, first_per_key
from forumlake.storage.scratch import materialize, temporary_folder
from forumlake.streaming.job import StreamJob
from forumlake.streaming.sinks import AppendTable
from forumlake.tables import LONG, STRING, struct_of

_JOIN_KEY = "submission_id"
_THREAD_SCHEMA = struct_of(
    {"submission_id": STRING, "title": STRING, "opened_utc": LONG}
)
_PENDING_SCHEMA = struct_of(
    {"comment_id": STRING, "submission_id": STRING, "written_utc": LONG}
)
_LINKED_SCHEMA = struct_of(
    {
        "comment_id": STRING,
        "submission_id": STRING,
        "title": STRING,
        "delay_seconds": LONG,
    }
)


class CommentLinker(StreamJob):
    """Joins each comment to its submission once, in the first batch where both are available."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self._threads = AppendTable(
            spark, f"{folder}/threads", _THREAD_SCHEMA, lambda df: df, _JOIN_KEY
        )
        self._early = AppendTable(
            spark, f"{folder}/early", _PENDING_SCHEMA, self._still_waiting, _JOIN_KEY
        )
        self._linked = AppendTable(spark, f"{folder}/linked", _LINKED_SCHEMA)

    def start(self, comments: DataFrame, submissions: DataFrame) -> StreamingQuery:
        """Start the query on the comment and submission streams."""
        replies = comments.dropna(subset="submission_id").select(
            F.col("id").alias("comment_id"),
            "submission_id",
            known_time().alias("written_utc"),
        )
        threads = submissions.select(
            F.col("id").alias("submission_id"),
            "title",
            known_time().alias("opened_utc"),
        )
        return self._start(
            union_all([replies, threads]).writeStream.foreachBatch(self._link)
        )

    def read(self) -> DataFrame:
        """Return the comments linked so far, with the thread title and delay since submission."""
        return self._linked.read()

    def waiting(self) -> DataFrame:
        """Return the pending comments whose submission has not arrived yet."""
        return self._still_waiting(self._early.read())

    def _still_waiting(self, buffered_comments: DataFrame) -> DataFrame:
        return lookup_join(
            buffered_comments, self._threads.read(), _JOIN_KEY, "left_anti"
        )

    def _link(self, batch_df: DataFrame, batch_id: int) -> None:
        is_comment = F.isnotnull("comment_id")
        comments = batch_df.where(is_comment).select(*_PENDING_SCHEMA.names)
        batch_threads = first_per_key(
            batch_df.where(~is_comment), _JOIN_KEY, ["opened_utc", "title"]
        )

        with temporary_folder(self.spark, "links") as folder:
            existing_threads = materialize(
                self._threads.read_matching(batch_df, batch_id), f"{folder}/old"
            )
            unseen_threads = exclude_stored_keys(
                batch_threads.select(*_THREAD_SCHEMA.names), existing_threads, _JOIN_KEY
            )
            new_threads = materialize(unseen_threads, f"{folder}/new")
            threads = existing_threads.unionByName(new_threads).withColumn(
                "is_known", F.lit(True)
            )
            joined_df = materialize(
                lookup_join(comments, threads, _JOIN_KEY, "left"), f"{folder}/comments"
            )
            # A thread is new in only one batch, so each pending comment is emitted exactly once.
            resolved_df = lookup_join(
                self._early.read_matching(new_threads, batch_id), new_threads, _JOIN_KEY
            )
            delay = F.col("written_utc") - F.col("opened_utc")
            linked_df = union_all([joined_df.where("is_known"), resolved_df])

            self._linked.commit(batch_id, linked_df.withColumn("delay_seconds", delay))
            self._threads.commit(batch_id, new_threads)
            self._early.commit(batch_id, joined_df.where(F.isnull("is_known")))
