"""Maintain running activity counts over a comment stream, including arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from forumlake.functions.times import has_time, known_time, utc_day
from forumlake.sources.dumps import Dumps
from forumlake.sources.records import COMMENTS, read_records
from forumlake.streaming.job import StreamJob
from forumlake.streaming.sinks import UpsertTable
from forumlake.tables import LONG, STRING, struct_of


class _RunningAggregate(StreamJob):
    """A streaming aggregation whose changed groups are upserted into a table after each batch."""

    schema: StructType
    key: tuple[str, ...]

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/totals", self.schema, self.key)

    def _keep_current(self, totals: DataFrame) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table().commit(batch_id, batch_df)

        return self._start(
            totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )


class SubredditTotals(_RunningAggregate):
    """Comment count, total score and latest known timestamp per subreddit."""

    schema = struct_of(
        {"subreddit": STRING, "n": LONG, "total_score": LONG, "last_utc": LONG}
    )
    key = ("subreddit",)

    def start(self, comments: DataFrame) -> StreamingQuery:
        """Start the query on a stream of comments."""
        return self._keep_current(
            comments.groupBy("subreddit").agg(
                F.count("*").alias("n"),
                F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
                F.max(known_time()).alias("last_utc"),
            )
        )


class DailyActivity(_RunningAggregate):
    """Distinct comment count per subreddit and UTC day.

    Duplicates may arrive weeks later, so every counted id stays in the deduplication state. The
    state key includes the id, which spreads a skewed subreddit across all state partitions.
    """

    schema = struct_of({"subreddit": STRING, "day": DateType(), "n_comments": LONG})
    key = ("subreddit", "day")

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream of dump lines."""
        return self._keep_current(
            read_records(Dumps.from_lines(lines), COMMENTS)
            .where(has_time())
            .select("subreddit", utc_day(F.col("created_utc")).alias("day"), "id")
            .dropDuplicates()
            .groupBy("subreddit", "day")
            .agg(F.count("*").alias("n_comments"))
        )
