"""Find and quarantine orphan rows whose parent submission or subreddit is missing.

Foreign keys are not enforced at load time, because a parent may arrive in another month's dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import known_time, month_label, month_number
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.sources.dumps import Dumps
from forumlake.sources.records import SUBMISSIONS, read_records
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT_CHECKED, COMMENT_LINKED


def with_parent_flag(
    df: DataFrame, column: str, parent_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if `column` matches a unique parent key. Nulls never match."""
    parents = parent_keys.toDF(column).withColumn(flag_column, F.lit(True))
    flagged_df = lookup_join(df, parents, column, "left")
    return flagged_df.select(*df.columns, F.isnotnull(flag_column).alias(flag_column))


def find_orphans(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose `column` is null or matches none of the unique parent keys."""
    return lookup_join(df, parent_keys.toDF(column), column, "left_anti").select(
        *df.columns
    )


def find_foreign_key_violations(
    comments: DataFrame, submissions: DataFrame, subreddits: DataFrame
) -> DataFrame:
    """Return the orphan rows for all three foreign keys, each with its missing parent key."""
    relations = {
        "comment_submission": (comments, "submission_id", submissions.select("id")),
        "comment_subreddit": (comments, "subreddit", subreddits.select("name")),
        "submission_subreddit": (submissions, "subreddit", subreddits.select("name")),
    }
    return union_all(
        find_orphans(child_df.select("id", column), column, parent_keys).select(
            F.lit(relation).alias("relation"),
            F.col("id").alias("child_id"),
            F.col(column).alias("missing_key"),
        )
        for relation, (child_df, column, parent_keys) in relations.items()
    )


def split_linked_comments(
    comments: DataFrame,
    submissions: DataFrame,
    subreddits: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite `comment_linked` and `comment_orphan`, and return the linked comments.

    A comment is linked if both its submission and its subreddit are stored. Rerunning after a load
    reclassifies orphans whose parents have arrived. The two tables are partitions of
    `comment_checked`, so they are written in one pass and committed atomically.
    """
    flagged_df = with_parent_flag(
        comments, "subreddit", subreddits.select("name"), "has_community"
    )
    flagged_df = with_parent_flag(
        flagged_df, "submission_id", submissions.select("id"), "has_thread"
    )
    is_linked = F.col("has_thread") & F.col("has_community")
    state = F.when(is_linked, "linked").otherwise("orphan")
    warehouse.replace(COMMENT_CHECKED, flagged_df.withColumn("state", state))
    return warehouse.read(COMMENT_LINKED)


def count_resolvable_orphans(
    dumps: Dumps, comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Count comments with a missing submission per month, and how many the dumps would resolve."""
    month_no = month_number(known_time()).alias("month_no")
    comment_counts = comments.groupBy("submission_id", month_no).count()
    stored_ids = submissions.select("id", F.lit(True).alias("is_stored"))
    dump_ids = read_records(dumps, SUBMISSIONS).select(
        "id", F.lit(False).alias("is_stored")
    )
    known_ids = (
        stored_ids.unionByName(dump_ids)
        .groupBy(F.col("id").alias("submission_id"))
        .agg(F.max("is_stored").alias("is_stored"))
    )
    is_unresolved = F.col("is_stored").isNull()
    n_resolved = F.sum(F.when(~F.col("is_stored"), F.col("count")).otherwise(0))
    n_unresolved = F.sum(F.when(is_unresolved, F.col("count")).otherwise(0))
    return (
        comment_counts.join(known_ids, "submission_id", "left")
        .groupBy("month_no")
        .agg(
            F.coalesce(month_label(F.col("month_no")), F.lit("unknown")).alias("month"),
            F.sum("count").alias("n_comments"),
            (n_resolved + n_unresolved).alias("n_orphans"),
            n_resolved.alias("n_resolved"),
            n_unresolved.alias("n_left"),
            F.count_if(is_unresolved & F.isnotnull("submission_id")).alias(
                "n_missing_threads"
            ),
        )
        .drop("month_no")
    )
