"""Data quality checks and remediation jobs for the dumps and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forumlake.ingest import audit
from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET, build_budget_report
from forumlake.ingest.intake import split_valid_and_rejected
from forumlake.plans.workspace import create_warehouse
from forumlake.quality import constraints, foreign_keys
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.scratch import new_path
from forumlake.tables import REJECTED_LINE, SUBMISSION, SUBREDDIT


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dumps into valid records and rejected lines, and return the quarantined lines."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_warehouse(snapshot)
    split_valid_and_rejected(snapshot.dumps, warehouse, new_path(spark, "accepted"))
    return warehouse.read(REJECTED_LINE).drop("line_no")


def error_budget(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = (DEFAULT_ERROR_BUDGET, 10),
) -> DataFrame:
    """Report the file, if any, at which each error budget would abort a load or export."""
    return build_budget_report(Snapshot(spark, data_dir).dumps, budgets)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome: blank, rejected, existing, duplicate or inserted."""
    snapshot = Snapshot(spark, data_dir)
    return audit.count_line_outcomes(snapshot.dumps, snapshot.core_tables)


def discarded_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the later comment versions that a load discards, and how many contain changes."""
    snapshot = Snapshot(spark, data_dir)
    return audit.find_discarded_versions(snapshot.dumps, snapshot.comments)


def dump_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's top-level keys by JSON type, including those that a load ignores."""
    return audit.profile_json_keys(Snapshot(spark, data_dir).dumps)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, flag, primary-key and foreign-key violations in the staged submissions."""
    snapshot = Snapshot(spark, data_dir)
    rules = constraints.submission_constraints(snapshot.subreddits)
    return constraints.count_violations(snapshot.read("staged_submissions"), rules)


def merge_staged_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the valid, new staged submissions, and quarantine the rest."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_warehouse(snapshot, SUBMISSION, SUBREDDIT)
    return constraints.merge_submissions(snapshot.read("staged_submissions"), warehouse)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the comments and submissions that reference a missing submission or subreddit."""
    snapshot = Snapshot(spark, data_dir)
    return foreign_keys.find_foreign_key_violations(
        snapshot.comments, snapshot.submissions, snapshot.subreddits
    )


def promote_linked_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate comments with valid foreign keys from orphans, and return the valid table."""
    snapshot = Snapshot(spark, data_dir)
    return foreign_keys.split_linked_comments(
        snapshot.comments,
        snapshot.submissions,
        snapshot.subreddits,
        create_warehouse(snapshot),
    )


def orphans_resolved_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan comments per month, and those whose missing submission is in the dumps."""
    snapshot = Snapshot(spark, data_dir)
    return foreign_keys.count_resolvable_orphans(
        snapshot.dumps, snapshot.comments, snapshot.submissions
    )
