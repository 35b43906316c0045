"""Statistics persist in the warehouse, track table changes and are reused by later applications."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forumlake.maintenance import planning
from forumlake.maintenance.compaction import compact
from forumlake.plans.maintenance.jobs import statistics_after_load
from forumlake.plans.plain_sql import load_reference_sql
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.row_changes import delete_where
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, CORE_TABLES, FILE_SUMMARY, LONG, SUBMISSION
from tests import support
from tests.support import (
    comment,
    make_comments_df,
    get_table_files,
    make_df,
    submission,
    unreadable,
)
from tests.test_commits import read_from_catalog, reopen_warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Use an isolated session, because statistics enable the cost-based optimizer."""
    return Warehouse(spark.newSession(), str(tmp_path))


def get_column_stats(warehouse: Warehouse, column: str, table=COMMENT) -> tuple:
    stats_df = planning.describe(warehouse, [table])
    return tuple(stats_df.where(F.col("column_name") == column).first())[2:]


def make_scored_comments(warehouse: Warehouse, **scores):
    return make_comments_df(
        warehouse.spark, *(comment(id, score=n) for id, n in scores.items())
    )


def test_sample_table_statistics_match_duckdb_within_tolerance(spark, data_dir):
    stats = {
        row[:2]: row[2:] for row in statistics_after_load(spark, data_dir).collect()
    }
    assert len(stats) == 33
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"
    connection = support.connect_duckdb(data_dir)
    for table in CORE_TABLES:
        connection.sql(load_reference_sql(f"load_{table.name}s")).create(
            f"loaded_{table.name}"
        )
        for name, data_type in table.columns.items():
            min_max = f"min({name}), max({name})" if data_type == LONG else "NULL, NULL"
            aggs = (
                f"count(*), count(*) - count({name}), {min_max}, count(DISTINCT {name})"
            )
            (expected,) = connection.sql(
                f"SELECT {aggs} FROM loaded_{table.name}"
            ).fetchall()
            assert stats[table.name, name][:4] == expected[:4]
            assert abs(stats[table.name, name][4] - expected[4]) <= 2 + expected[4] / 10


def test_reopened_warehouse_uses_statistics_without_scanning_data(data_dir, warehouse):
    comments = warehouse.replace(COMMENT, Snapshot(warehouse.spark, data_dir).comments)
    n_rows = comments.count()
    n_filtered = comments.where("score > 100").count()
    planning.analyze(warehouse, [COMMENT])
    with unreadable(
        get_table_files(warehouse, COMMENT) | get_table_files(warehouse, FILE_SUMMARY)
    ):
        reopened = reopen_warehouse(warehouse)
        assert (
            planning.estimate_row_count(read_from_catalog(reopened))
            == get_column_stats(reopened, "id")[0]
            == n_rows
        )
        filtered_df = reopened.spark.sql(
            f"SELECT * FROM {reopened.sql_name(COMMENT)} WHERE score > 100"
        )
        assert (
            abs(planning.estimate_row_count(filtered_df) - n_filtered) <= n_rows / 200
        )
        score_stats_df = reopened.spark.sql(
            f"DESCRIBE EXTENDED {reopened.sql_name(COMMENT)}_files score"
        )
        assert "num_of_bins: 500" in dict(score_stats_df.collect())["histogram"]


def test_statistics_update_is_incremental_and_idempotent_after_interruptions(warehouse):
    warehouse.replace(COMMENT, make_scored_comments(warehouse, a=-(2**63), b=None))
    planning.analyze(warehouse, [COMMENT])
    with unreadable(get_table_files(warehouse, COMMENT)):
        warehouse.append(
            COMMENT, make_scored_comments(warehouse, c=2**63 - 1, d=0, e=0)
        )
        for table in (FILE_SUMMARY, COMMENT):
            with support.stop_at_commit(table):
                planning.update_statistics(warehouse)
        assert planning.estimate_row_count(read_from_catalog(warehouse)) is None
        with pytest.raises(planning.MissingStatisticsError):
            planning.describe(warehouse, [COMMENT])
        planning.update_statistics(reopen_warehouse(warehouse))
    assert get_column_stats(warehouse, "score") == (5, 1, -(2**63), 2**63 - 1, 3)


def test_statistics_reflect_deletes_compaction_and_truncation(warehouse):
    warehouse.replace(
        COMMENT, make_scored_comments(warehouse, a=1, b=2, c=9).repartition(3, "id")
    )
    planning.analyze(warehouse, [COMMENT])
    delete_where(warehouse, COMMENT, F.col("id") == "c")
    compact(warehouse)
    assert get_column_stats(warehouse, "score") == (2, 0, 1, 2, 2)
    assert warehouse.read(FILE_SUMMARY).count() == len(COMMENT.columns)
    warehouse.truncate(COMMENT)
    planning.update_statistics(warehouse)
    assert get_column_stats(warehouse, "score") == (0, 0, None, None, 0)


def test_statistics_handle_empty_strings_and_non_finite_numbers(warehouse):
    ratios = [math.nan, math.inf, 0.0, -0.0, 0.5]
    rows = [
        submission(str(n), upvote_ratio=x, url=None, score=None)
        for n, x in enumerate(ratios)
    ]
    warehouse.replace(SUBMISSION, make_df(warehouse.spark, rows, SUBMISSION.schema))
    planning.analyze(warehouse, [SUBMISSION])
    assert get_column_stats(warehouse, "title", SUBMISSION) == (5, 0, None, None, 1)
    assert get_column_stats(warehouse, "upvote_ratio", SUBMISSION) == (
        5,
        0,
        None,
        None,
        4,
    )
    assert get_column_stats(warehouse, "score", SUBMISSION) == (5, 5, None, None, 0)
    filtered_df = read_from_catalog(warehouse, SUBMISSION).where(
        "upvote_ratio > 0.1 OR pinned OR score < 0"
    )
    assert planning.estimate_row_count(filtered_df) is not None
    assert filtered_df.count() == 3
