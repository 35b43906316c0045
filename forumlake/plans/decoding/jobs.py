"""Dry runs of individual ingestion steps, for inspecting how each transforms the dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.analytics.counts import get_most_frequent
from forumlake.functions import cleaning
from forumlake.ingest.audit import file_kind
from forumlake.ingest.intake import SOURCE_KIND_BY_TABLE, first_offers
from forumlake.operators.frames import union_all, repartition_if_small
from forumlake.operators.keys import exclude_stored_keys
from forumlake.sources import archives, records
from forumlake.sources.dumps import DUMP_ORDER, file_month, is_dump_file
from forumlake.sources.records import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from forumlake.sources.snapshot import Snapshot
from forumlake.sources.tsv import sanitize_strings
from forumlake.tables import COMMENT, SUBMISSION, SUBREDDIT, Table


def unpack_dump_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of every archive, regardless of codec, window size or framing."""
    files = Snapshot(spark, data_dir).read("dump_archives")
    return archives.read_archive_lines(repartition_if_small(files, "file_name"))


def archive_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress each zstd archive to report its line count and compressed and raw byte sizes."""
    files = Snapshot(spark, data_dir).read("dump_archives")
    zstd_files = files.where(F.col("file_name").endswith(archives.ZSTD_SUFFIX))
    decompressed_stats = archives.measure(repartition_if_small(zstd_files, "file_name"))
    sizes = zstd_files.select(
        "file_name", F.length("content").cast("long").alias("packed_bytes")
    )
    return sizes.join(decompressed_stats, "file_name")


def file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's target table and month, derived from its name, and its line count."""
    month = F.when(is_dump_file(), file_month())
    by_file = Snapshot(spark, data_dir).dumps.lines().groupBy("file_name")
    return by_file.agg(
        file_kind().alias("kind"), month.alias("month"), F.count("*").alias("n_lines")
    )


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's lines by outcome: accepted, blank, or the rejection reason."""
    dumps = Snapshot(spark, data_dir).dumps
    classified = union_all(records.classify_lines(dumps, kind) for kind in KINDS)
    return classified.groupBy("file_name", "outcome").agg(F.count("*").alias("n_lines"))


def parse_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 8 raw fields of each successfully parsed comment line."""
    return _read_decoded_records(Snapshot(spark, data_dir), COMMENTS)


def parse_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 raw fields of each successfully parsed submission line."""
    return _read_decoded_records(Snapshot(spark, data_dir), SUBMISSIONS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw comment fields with missing and null values replaced by defaults."""
    return records.fill_defaults(parse_comments(spark, data_dir), COMMENTS)


def strip_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment body without NUL (U+0000) characters, and the number removed."""
    body = cleaning.strip_nul(F.col("body"))
    n_removed = F.length("body") - F.length(body)
    return _select_per_comment_line(
        spark, data_dir, body=body, n_removed=n_removed.cast("long")
    )


def strip_type_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's submission and parent ids, with and without their type prefixes."""
    return _select_per_comment_line(
        spark,
        data_dir,
        raw_link_id=F.col("link_id"),
        submission_id=cleaning.strip_type_prefix(F.col("link_id")),
        raw_parent_id=F.col("parent_id"),
        parent_id=cleaning.strip_type_prefix(F.col("parent_id")),
    )


def coerce_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's timestamp in whole epoch seconds: 0 if missing, null if unparseable."""
    epoch_seconds = cleaning.coerce_epoch(F.col("created_utc"))
    return _select_per_comment_line(spark, data_dir, created_utc=epoch_seconds)


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored comment's text flattened to a single line, as in an export."""
    flattened = cleaning.flatten_text(F.col("text"))
    return Snapshot(spark, data_dir).comments.select("id", flattened.alias("text"))


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted comment line as a cleaned table row, including duplicates."""
    return records.read_records(Snapshot(spark, data_dir).dumps, COMMENTS)


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted submission line as a cleaned table row, including duplicates."""
    accepted = records.read_records(Snapshot(spark, data_dir).dumps, SUBMISSIONS)
    return accepted.select(*DUMP_ORDER, *SUBMISSION.columns)


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight string fields exported per comment line when real timestamps are kept."""
    sanitized = sanitize_strings(normalize_comments(spark, data_dir), COMMENT.schema)
    return sanitized.select(*[F.col(name).cast("string") for name in COMMENT.columns])


def first_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comments in the dumps, keeping the first version in dump order."""
    return _read_first_versions(Snapshot(spark, data_dir), COMMENT)


def first_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subreddit in the dumps, derived from its first submission."""
    return _read_first_versions(Snapshot(spark, data_dir), SUBREDDIT)


def new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that a load would insert."""
    return exclude_stored_keys(
        first_comments(spark, data_dir), Snapshot(spark, data_dir).comments, "id"
    )


def new_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subreddits that a load would insert."""
    existing_df = Snapshot(spark, data_dir).subreddits
    return exclude_stored_keys(first_subreddits(spark, data_dir), existing_df, "name")


def top_subreddits_from_dumps(
    spark: SparkSession, data_dir: str, k: int = 1_000
) -> DataFrame:
    """Rank subreddits by distinct comment count directly from the dumps, without a warehouse."""
    return get_most_frequent(first_comments(spark, data_dir), "subreddit", k)


def _read_decoded_records(snapshot: Snapshot, kind: RecordKind) -> DataFrame:
    return (
        records.decode(snapshot.dumps, kind)
        .where("is_decoded")
        .select(*DUMP_ORDER, *kind.fields)
    )


def _select_per_comment_line(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return parse_comments(spark, data_dir).select(*DUMP_ORDER, *aliased_cols)


def _read_first_versions(snapshot: Snapshot, table: Table) -> DataFrame:
    return first_offers(
        records.read_records(snapshot.dumps, SOURCE_KIND_BY_TABLE[table]), table
    )
