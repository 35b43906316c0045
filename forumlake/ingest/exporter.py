"""Export dumps as TSV files for bulk loading into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET, check_file_budget
from forumlake.ingest.intake import first_offers, take_in, warn_about_unrecognized_files
from forumlake.operators.keys import exclude_stored_keys
from forumlake.sources.dumps import Dumps
from forumlake.sources.records import (
    COMMENTS,
    RecordKind,
    is_accepted,
    is_bad,
    classify_lines,
)
from forumlake.sources.tsv import sanitize_strings, read_tsv, tsv_line, write_tsv
from forumlake.storage import files
from forumlake.storage.barring import drop_blocked_authors
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT


def export_tsv(
    dumps: Dumps,
    kind: RecordKind,
    output_dir: str,
    *,
    zero_time: bool = False,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> None:
    """Export all accepted records of one kind, including duplicates, in table column order.

    Args:
        output_dir: Destination for the TSV files. Must not already exist.
        zero_time: Write 0 for every `created_utc`, for consumers that don't expect timestamps.

    Raises:
        ErrorBudgetExceeded: If any file has more than `budget` bad lines. In that case
            `output_dir` is not created.
    """
    spark = dumps.spark
    output_dir = files.qualify_path(spark, output_dir)
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    warn_about_unrecognized_files(dumps)

    sanitized_df = sanitize_strings(classify_lines(dumps, kind), kind.table.schema)
    if zero_time:
        sanitized_df = sanitized_df.withColumn("created_utc", F.lit(0))
    # In one pass, write accepted rows and each skipped line's file name to separate partitions.
    text = F.when(is_accepted(), tsv_line(kind.table.columns)).otherwise(
        F.col("file_name")
    )
    partition_col = (
        F.when(is_accepted(), "rows")
        .when(is_bad(), "bad")
        .otherwise("blank")
        .alias("pile")
    )
    with files.temporary_subfolder(
        spark, output_dir.rpartition("/")[0], "_export"
    ) as staging_dir:
        accepted_dir = f"{staging_dir}/pile=rows"
        rejected_dir = f"{staging_dir}/pile=bad"
        files.make_folder(spark, accepted_dir)
        sanitized_df.select(text, partition_col).write.mode("append").partitionBy(
            "pile"
        ).text(staging_dir)
        if files.exists(spark, rejected_dir):
            check_file_budget(spark.read.text(rejected_dir).toDF("file_name"), budget)
        files.publish(spark, accepted_dir, output_dir)


def copy_month(
    dumps: Dumps,
    month: str,
    warehouse: Warehouse,
    output_dir: str,
    *,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> DataFrame:
    """Export one month's new comments to `output_dir`, append them and return the inserted rows.

    A bulk copy can't skip key conflicts, so rows are deduplicated and existing ids are excluded
    before export. Comments from blocked authors are also excluded.
    """
    with take_in(dumps.of_month(month), [COMMENTS]) as batch:
        if batch.n_bad > budget:
            check_file_budget(batch.rejected(), budget)
        sanitized_df = sanitize_strings(batch.accepted(COMMENTS), COMMENT.schema)
        warehouse.create(COMMENT)
        comments_df = drop_blocked_authors(
            first_offers(sanitized_df, COMMENT), warehouse
        )
        write_tsv(
            exclude_stored_keys(comments_df, warehouse.read(COMMENT), "id"), output_dir
        )
    return warehouse.append(
        COMMENT, read_tsv(warehouse.spark, output_dir, COMMENT.schema)
    )
