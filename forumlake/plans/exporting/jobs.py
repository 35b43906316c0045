"""Export jobs that write TSV or dump files. Each job reads its output back and returns it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.ingest import exporter
from forumlake.ingest.audit import file_kind
from forumlake.ingest.extracts import extract_subreddits
from forumlake.operators.frames import union_all
from forumlake.operators.ranking import with_running_total
from forumlake.plans.defaults import PARTITIONED_SUBREDDITS
from forumlake.plans.workspace import create_warehouse
from forumlake.sources.dumps import DUMP_ORDER, Dumps
from forumlake.sources.records import COMMENTS, SUBMISSIONS
from forumlake.sources.snapshot import Snapshot
from forumlake.sources.tsv import sanitize_strings, read_tsv, write_tsv
from forumlake.storage.scratch import materialize, new_path
from forumlake.tables import COMMENT, STRING, SUBMISSION, struct_of


def export_comments_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all comment records, including duplicates, as eight strings with zeroed timestamps."""
    dumps = Dumps.at(spark, Snapshot(spark, data_dir).path("dump_lines"))
    output_dir = new_path(spark, "tsv")
    exporter.export_tsv(dumps, COMMENTS, output_dir, zero_time=True)
    return read_tsv(
        spark, output_dir, struct_of(dict.fromkeys(COMMENT.columns, STRING))
    )


def export_submissions_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all submission records, including duplicates, with their original timestamps."""
    output_dir = new_path(spark, "tsv")
    exporter.export_tsv(Snapshot(spark, data_dir).dumps, SUBMISSIONS, output_dir)
    return read_tsv(spark, output_dir, SUBMISSION.schema)


def export_stored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored comment table, sanitizing strings for TSV and preserving nulls."""
    output_dir = new_path(spark, "tsv")
    write_tsv(
        sanitize_strings(Snapshot(spark, data_dir).comments, COMMENT.schema), output_dir
    )
    return read_tsv(spark, output_dir, COMMENT.schema)


def copy_month_via_tsv(
    spark: SparkSession, data_dir: str, month: str = "2023-01"
) -> DataFrame:
    """Bulk-copy one month's new comments through TSV files, and return the appended rows."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data, COMMENT)
    return exporter.copy_month(data.dumps, month, warehouse, new_path(spark, "tsv"))


def extract_subreddit_dumps(
    spark: SparkSession,
    data_dir: str,
    subreddits: Sequence[str] = PARTITIONED_SUBREDDITS,
) -> DataFrame:
    """Extract per-subreddit dumps from the archives and return their lines with line numbers."""
    archives = Dumps.from_archives(Snapshot(spark, data_dir).read("dump_archives"))
    output_dirs = extract_subreddits(archives, subreddits, new_path(spark, "extracts"))
    lines = union_all(
        Dumps.at(spark, output_dir).lines().withColumn("subreddit", F.lit(name))
        for name, output_dir in output_dirs.items()
    )
    extract_key = F.struct("subreddit", file_kind().alias("kind")).alias("extract")
    lines = materialize(
        lines.select(extract_key, *DUMP_ORDER, "line", F.lit(1).alias("one"))
    )
    numbered_lines = with_running_total(lines, "extract", DUMP_ORDER, "one")
    return numbered_lines.select("extract.*", F.col("total").alias("position"), "line")
