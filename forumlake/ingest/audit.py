"""Dry-run and post-load audit reports for dump ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.ingest.loader import LoadResult
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.sources import records
from forumlake.sources.dumps import DUMP_ORDER, Dumps, has_prefix, is_dump_file
from forumlake.sources.json_lines import explode_keys
from forumlake.sources.records import BLANK, COMMENTS, KINDS, SUBMISSIONS, RecordKind
from forumlake.storage.barring import with_blocked_flag
from forumlake.storage.scratch import materialize
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import BLOCKED_AUTHOR, COMMENT, CORE_TABLES, SUBMISSION, Table

_LINE_COUNT_COLUMNS = (
    "n_lines",
    "n_blank",
    "n_rejected",
    "n_stored",
    "n_repeated",
    "n_inserted",
)


def file_kind() -> Column:
    """Return a file's target table name, `comment` or `submission`, or `other` if it has none."""
    return (
        F.when(has_prefix(COMMENTS.prefix), COMMENT.name)
        .when(has_prefix(SUBMISSIONS.prefix), SUBMISSION.name)
        .otherwise("other")
    )


def count_line_outcomes(
    dumps: Dumps,
    existing_tables: Mapping[Table, DataFrame],
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count the blank, rejected, already stored, duplicate and new lines in each file.

    Args:
        warehouse: If it has an author blocklist, new rows from blocked authors are counted
            separately as `n_barred`.
    """
    warehouse = warehouse if warehouse and warehouse.exists(BLOCKED_AUTHOR) else None
    count_columns = (
        (*_LINE_COUNT_COLUMNS, "n_barred") if warehouse else _LINE_COUNT_COLUMNS
    )
    unrecognized_df = (
        dumps.where(~is_dump_file())
        .lines()
        .select("file_name", F.lit(1).alias("n_lines"))
    )
    outcome_dfs = [
        _count_outcomes_by_id(dumps, kind, existing_tables[kind.table], warehouse)
        for kind in KINDS
    ]
    return (
        union_all([*outcome_dfs, unrecognized_df])
        .groupBy("file_name", file_kind().alias("kind"))
        .agg(*[_sum_or_zero(name) for name in count_columns])
    )


def _count_outcomes_by_id(
    dumps: Dumps, kind: RecordKind, existing_df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    classified_df = records.classify_lines(dumps, kind)
    is_first_blocked = F.lit(False)
    if warehouse:
        classified_df = with_blocked_flag(classified_df, warehouse)
        is_first_blocked = F.min_by("is_barred", "line_no")
    # Pre-aggregate so each id has one row per file, regardless of how many duplicates it has.
    counts_df = (
        classified_df.withColumn("id", F.when(records.is_accepted(), F.col("id")))
        .groupBy("file_name", "outcome", "id")
        .agg(F.count("*").alias("count"), is_first_blocked.alias("is_barred"))
        .join(existing_df.select("id", F.lit(True).alias("is_stored")), "id", "left")
    )
    n_lines = F.col("count")
    is_new = records.is_accepted() & F.col("is_stored").isNull()
    is_first_file = F.col("file_name") == F.min("file_name").over(
        Window.partitionBy("id")
    )
    return counts_df.select(
        "file_name",
        n_lines.alias("n_lines"),
        F.when(F.col("outcome") == BLANK, n_lines).alias("n_blank"),
        F.when(records.is_bad(), n_lines).alias("n_rejected"),
        F.when(F.col("is_stored"), n_lines).alias("n_stored"),
        F.when(is_new, n_lines - is_first_file.cast("long")).alias("n_repeated"),
        F.when(is_new & ~F.col("is_barred"), is_first_file.cast("long")).alias(
            "n_inserted"
        ),
        F.when(is_new & F.col("is_barred"), is_first_file.cast("long")).alias(
            "n_barred"
        ),
    )


def find_discarded_versions(dumps: Dumps, comments_df: DataFrame) -> DataFrame:
    """Report each comment's versions dropped by deduplication and how they differ from the kept one."""
    records_df = materialize(
        records.read_records(dumps, COMMENTS).select("id", "text", "score", *DUMP_ORDER)
    )
    version = F.struct("text", "score")
    sort_key = F.struct(*DUMP_ORDER)
    is_stored = F.col("stored").isNotNull()
    retained_df = materialize(
        records_df.groupBy("id")
        .agg(
            F.count("*").alias("n_lines"),
            F.min_by(version, sort_key).alias("first"),
            F.max_by("score", sort_key).alias("last_score"),
        )
        .join(comments_df.select("id", version.alias("stored")), "id", "left")
        .where(is_stored | (F.col("n_lines") > 1))
        .select(
            "id",
            F.when(is_stored, "stored").otherwise("dump").alias("kept_from"),
            (F.col("n_lines") - (~is_stored).cast("long")).alias("n_discarded"),
            F.coalesce("stored", "first").alias("kept"),
            "last_score",
        )
    )
    # A retained record never differs from itself, so it doesn't need to be filtered out.
    changes_df = (
        lookup_join(records_df, retained_df.select("id", "kept"), "id")
        .groupBy("id")
        .agg(
            F.count_if(~F.equal_null("text", "kept.text")).alias("n_text_changed"),
            F.count_if(~F.equal_null("score", "kept.score")).alias("n_score_changed"),
        )
    )
    return retained_df.join(changes_df, "id").select(
        "id",
        "kept_from",
        "n_discarded",
        "n_text_changed",
        "n_score_changed",
        F.col("kept.score").alias("kept_score"),
        "last_score",
    )


def profile_json_keys(dumps: Dumps) -> DataFrame:
    """Count lines by file, top-level key and JSON type to detect schema drift."""
    keys_df = explode_keys(dumps.where(is_dump_file()).lines(), F.col("line"))
    return keys_df.groupBy("file_name", "json_key", "json_type").agg(
        F.count("*").alias("n_lines")
    )


def reconcile(
    result: LoadResult, initial_tables: Mapping[Table, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Reconcile a load's row counts per table: before, incoming, inserted, skipped and after."""

    def reconcile_table(table: Table) -> DataFrame:
        stages = {
            "n_before": initial_tables[table],
            "n_inserted": result.inserted[table],
            "n_after": warehouse.read(table),
        }
        stage_flags_df = union_all(
            df.select(F.lit(1).alias(name)) for name, df in stages.items()
        )
        n_incoming = F.lit(result.n_offered[table]).cast("long")
        return stage_flags_df.agg(
            F.lit(table.name).alias("table_name"),
            _sum_or_zero("n_before"),
            n_incoming.alias("n_offered"),
            _sum_or_zero("n_inserted"),
            (n_incoming - F.count("n_inserted")).alias("n_skipped"),
            _sum_or_zero("n_after"),
        )

    return union_all(reconcile_table(table) for table in result.n_offered)


def compute_monthly_growth(
    runs: Mapping[str, LoadResult], initial_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the rows inserted by each monthly run and the orphan comments remaining after it.

    Args:
        runs: Load results keyed by month, in execution order.
        initial_tables: The three core tables before the first run.
    """
    # Tag each row with the run that inserted it; pre-existing rows get run 0.
    tagged_tables = {
        table: union_all(
            df.withColumn("run", F.lit(run))
            for run, df in enumerate(
                [initial_tables[table], *(r.inserted[table] for r in runs.values())]
            )
        )
        for table in CORE_TABLES
    }
    count_dfs = [
        df.where(F.col("run") > 0)
        .groupBy("run")
        .agg(F.count("*").alias(f"n_new_{table.name}s"))
        for table, df in tagged_tables.items()
    ]
    orphans_df = _count_orphans_by_run(
        tagged_tables[COMMENT], tagged_tables[SUBMISSION], len(runs)
    )
    runs_df = (
        initial_tables[COMMENT]
        .sparkSession.range(1, len(runs) + 1, numPartitions=1)
        .toDF("run")
    )

    metrics_df = union_all([runs_df, *count_dfs, orphans_df])
    month = F.get(F.lit(list(runs)).cast("array<string>"), F.col("run").cast("int") - 1)
    return metrics_df.groupBy(month.alias("month")).agg(
        *map(_sum_or_zero, metrics_df.columns[1:])
    )


def _count_orphans_by_run(
    comments_df: DataFrame, submissions_df: DataFrame, n_runs: int
) -> DataFrame:
    """Count the comments whose submission is still missing after each run, using a single join."""
    threads_df = comments_df.groupBy("submission_id", "run").count()
    parents_df = submissions_df.select(
        F.col("id").alias("submission_id"), F.col("run").alias("linked")
    )
    intervals_df = (
        threads_df.join(parents_df, "submission_id", "left")
        .groupBy(
            F.greatest("run", F.lit(1)).alias("first"),
            F.coalesce(F.col("linked") - 1, F.lit(n_runs)).alias("last"),
        )
        .agg(F.sum("count").alias("n_orphans"))
        .where(F.col("first") <= F.col("last"))
    )
    return intervals_df.select(
        F.explode(F.sequence("first", "last")).alias("run"), "n_orphans"
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
