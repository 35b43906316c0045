"""Discover dump files and read their lines from any supported storage format.

A dump file name consists of `RC_` (comments) or `RS_` (submissions), the month and any suffix, as
in `RC_2023-01.zst`. Records are deduplicated using dump order: file name, then line number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.frames import repartition_if_small
from forumlake.operators.ranking import row_in_partition
from forumlake.sources.archives import ZSTD_SUFFIX, read_and_repartition_lines

COMMENT_PREFIX = "RC_"
SUBMISSION_PREFIX = "RS_"
DUMP_ORDER = ("file_name", "line_no")

# Line numbers reserved per byte of a file split; far more than needed, so ranges never overlap.
_LINE_NUMBERS_PER_BYTE = 1 << 16
# Below this size, the lines of one record kind or month may be concentrated in a few splits.
_LINE_BYTES_PER_CORE = 64 << 20


def has_prefix(prefix: str) -> Column:
    return F.col("file_name").startswith(prefix)


def is_dump_file() -> Column:
    return has_prefix(COMMENT_PREFIX) | has_prefix(SUBMISSION_PREFIX)


def file_month() -> Column:
    """Return the `YYYY-MM` that follows a dump file's prefix."""
    return F.substring("file_name", len(COMMENT_PREFIX) + 1, len("YYYY-MM"))


def source_file_name() -> Column:
    """Return the URL-decoded source file name for each row of a file scan."""
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")


def is_table_path(path: str) -> bool:
    """Return whether `path` is a Parquet table rather than a directory of dump files."""
    return path.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class Dumps:
    """A set of dump files. Files excluded by a filter are never opened.

    Attributes:
        names: The `file_name` of each file. May contain duplicates.
        read: Returns the lines of the files whose `file_name` matches a predicate.
    """

    names: DataFrame
    read: Callable[[Column], DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Dumps:
        """Open a directory of dump files, or a `.parquet` table of their lines or raw bytes."""
        if not is_table_path(path):
            return cls.in_folder(spark, path)
        df = spark.read.parquet(path)
        return cls.from_archives(df) if "content" in df.columns else cls.from_lines(df)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Dumps:
        """Wrap a batch or streaming DataFrame of `(file_name, line_no, line)`."""

        def read(file_filter: Column) -> DataFrame:
            return repartition_if_small(
                lines.where(file_filter), "line_no", _LINE_BYTES_PER_CORE
            )

        return cls(lines.select("file_name"), read)

    @classmethod
    def from_archives(cls, archives: DataFrame) -> Dumps:
        """Wrap a DataFrame of `(file_name, content)`, with one row per file."""
        archives_with_size = archives.withColumn("size", F.length("content"))

        def read(file_filter: Column) -> DataFrame:
            return read_and_repartition_lines(archives_with_size.where(file_filter))

        return cls(archives.select("file_name"), read)

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> Dumps:
        """Open a directory of uncompressed and zstd-compressed files."""
        listing = (
            spark.read.format("binaryFile")
            .load(directory)
            .select(
                source_file_name(),
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_size").alias("size"),
            )
        )
        is_compressed = F.col("file_name").endswith(ZSTD_SUFFIX)

        def read(file_filter: Column) -> DataFrame:
            decompressed = read_and_repartition_lines(
                listing.where(file_filter & is_compressed)
            )
            return _read_uncompressed(
                spark, directory, file_filter & ~is_compressed
            ).unionByName(decompressed)

        return cls(listing.select("file_name"), read)

    @property
    def spark(self) -> SparkSession:
        return self.names.sparkSession

    def where(self, condition: Column) -> Dumps:
        """Filter files by a condition on `file_name`."""
        return Dumps(
            self.names.where(condition),
            lambda file_filter: self.read(condition & file_filter),
        )

    def of_month(self, month: str) -> Dumps:
        """Select the comment and submission files for a `YYYY-MM` month."""
        # Prefix filters allow data skipping based on Parquet statistics.
        has_month_prefix = has_prefix(COMMENT_PREFIX + month) | has_prefix(
            SUBMISSION_PREFIX + month
        )
        return self.where(has_month_prefix & (file_month() == month))

    def months(self) -> list[str]:
        """List the months that have a dump file, in ascending order."""
        months = self.names.where(is_dump_file()).select(file_month()).distinct()
        return sorted(month for (month,) in months.collect())

    def lines(self) -> DataFrame:
        """Return `(file_name, line_no, line)`. Line numbers increase per file but may have gaps."""
        return self.read(F.lit(True))


def _read_uncompressed(
    spark: SparkSession, directory: str, file_filter: Column
) -> DataFrame:
    """Read uncompressed files in parallel splits, preserving line order without a shuffle."""
    lines = spark.read.text(directory, lineSep="\n").select(
        source_file_name(),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )
    line_no = F.col("offset") * _LINE_NUMBERS_PER_BYTE + row_in_partition() + 1
    return lines.where(file_filter).select(
        "file_name", line_no.alias("line_no"), "line"
    )
