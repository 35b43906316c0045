from __future__ import annotations

import math
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forumlake.maintenance import layout, planning, trial, upkeep
from forumlake.plans.maintenance.jobs import (
    analyze_tables,
    sample_trial_table,
    storage_report,
)
from forumlake.quality.constraints import merge_submissions
from forumlake.quality.foreign_keys import split_linked_comments
from forumlake.search.index import SearchIndex
from forumlake.sources.snapshot import SCHEMAS, Snapshot
from forumlake.storage.coverage import IndexCoverage
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    COMMENT,
    COMMENT_BY_AUTHOR,
    COMMENT_BY_SUBREDDIT,
    COMMENT_LINKED,
    COMMENT_ORPHAN,
    COMMENT_PARTITIONED,
    COMMENT_TRIAL,
    POSTING,
    REJECTED_SUBMISSION,
    SUBMISSION,
    SUBMISSION_FLAGS,
    SUBREDDIT,
)
from tests import support
from tests.support import (
    assert_rows,
    row_counts,
    comment,
    make_comments_df,
    make_df,
    get_executed_plan,
    submission,
)

PETS = [("pets", "t5_a", 1, "public")]
COMMENT_COPIES = (COMMENT_BY_AUTHOR, COMMENT_BY_SUBREDDIT, COMMENT_PARTITIONED)


def write_with_copies(warehouse, *rows: dict) -> None:
    comments = warehouse.replace(COMMENT, make_comments_df(warehouse.spark, *rows))
    layout.cluster_copies({COMMENT: comments}, warehouse)
    layout.partition_comments(comments, ["pets"], warehouse)


def assert_all_lookups_match(warehouse, column: str, expected) -> None:
    assert_rows(
        layout.look_up(warehouse, COMMENT, author="ann").select(column), expected
    )
    assert_rows(
        layout.look_up(warehouse, COMMENT, subreddit="pets").select(column), expected
    )
    assert_rows(
        layout.read_subreddit_partition(warehouse, "pets").select(column), expected
    )


def test_listed_subreddit_is_read_from_dedicated_partition(spark, warehouse):
    names = ["0042", "42", "pets", "pets ", "", None]
    df = make_comments_df(
        spark, *[comment(str(n), subreddit=name) for n, name in enumerate(names)]
    )
    partitioned_df = layout.partition_comments(df, ["pets", "0042"], warehouse)
    expected = zip(names, [2, 0, 1, 0, 0, 0], strict=True)
    assert_rows(partitioned_df.select("subreddit", "partition_no"), expected)

    subreddit_df = layout.read_subreddit_partition(warehouse, "0042")
    assert {Path(file).parent.name for file in subreddit_df.inputFiles()} == {
        "partition_no=2"
    }
    assert_rows(subreddit_df.select("id"), ["0"])
    assert_rows(layout.read_subreddit_partition(warehouse, "pets ").select("id"), ["3"])


def test_clustered_copy_stores_all_rows_in_sorted_range_partitioned_files(
    spark, data_dir, warehouse, tmp_path
):
    comments = Snapshot(spark, data_dir).comments
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout.cluster_copies({COMMENT: comments}, warehouse)
    assert row_counts(warehouse.read(COMMENT_BY_AUTHOR)) == row_counts(comments)

    files = sorted(tmp_path.rglob("comment_by_author/*/*.parquet"))
    authors_per_file = [
        pq.read_table(file)["author"].drop_null().to_pylist() for file in files
    ]
    assert len(files) == 8
    assert all(names == sorted(names) for names in authors_per_file)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(authors_per_file)
    )

    result = layout.look_up(warehouse, COMMENT, author="[deleted]")
    assert "EqualTo(author,[deleted])" in get_executed_plan(result)
    with pytest.raises(ValueError, match="arranged by score"):
        layout.look_up(warehouse, COMMENT, score="1")


def test_lookups_include_appended_rows_and_copies_update_incrementally(
    spark, warehouse, tmp_path
):
    write_with_copies(
        warehouse, comment("a"), comment("x", author="bo", subreddit="cars")
    )
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    for file in tmp_path.rglob("comment/*/*.parquet"):
        file.write_bytes(b"?" * file.stat().st_size)
    warehouse.append(COMMENT, make_comments_df(spark, comment("b")))
    assert_all_lookups_match(warehouse, "id", "ab")

    for _ in range(2):
        layout.update_copies(warehouse)
    assert_all_lookups_match(warehouse, "id", "ab")
    for copy in COMMENT_COPIES:
        assert_rows(warehouse.read(copy).select("id"), "abx")


def test_interrupted_update_does_not_lose_or_duplicate_rows(spark, warehouse):
    write_with_copies(warehouse, comment("a"))
    warehouse.append(COMMENT, make_comments_df(spark, comment("b"), comment("c")))
    with support.stop_at_commit(COMMENT_BY_AUTHOR):
        layout.update_copies(warehouse)
    assert_all_lookups_match(warehouse, "id", "abc")
    layout.update_copies(warehouse)
    assert_all_lookups_match(warehouse, "id", "abc")


def test_lookups_and_search_return_repaired_timestamps_after_interruption(
    spark, warehouse, monkeypatch
):
    write_with_copies(
        warehouse, comment("a", created_utc=0), comment("b", created_utc=5)
    )
    SearchIndex.build(warehouse.read(COMMENT), [], warehouse)
    lines = [
        support.json_record(id, created_utc=epoch) for epoch in (0, 7, 8) for id in "ab"
    ]
    dumps = support.make_dumps(spark, {"RC_2022-01": lines})
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "refresh_indexes", lambda _: None)
        assert_rows(upkeep.repair_times(dumps, warehouse), [("a", 7)])
    assert_all_lookups_match(warehouse, "created_utc", [7, 5])
    assert_rows(SearchIndex(warehouse).search("hello").select("created_utc"), [7, 5])

    version = warehouse.folder(COMMENT)
    assert upkeep.repair_times(dumps, warehouse).isEmpty()
    assert warehouse.folder(COMMENT) == version
    assert not any(
        IndexCoverage(warehouse, table).is_stale for table in [*COMMENT_COPIES, POSTING]
    )
    assert_all_lookups_match(warehouse, "created_utc", [7, 5])


def test_planner_row_count_estimates_are_within_tolerance(spark, data_dir):
    results = {
        query: counts for query, *counts in analyze_tables(spark, data_dir).collect()
    }
    assert len(results) == 8
    for query, (n_rows, estimate) in results.items():
        is_grouping = query.endswith(("_authors", "_subreddits"))
        n_table_rows = n_rows if "_" not in query else results["comment"][0]
        assert abs(estimate - n_rows) <= 2 + (
            n_rows / 5 if is_grouping else n_table_rows / 100
        ), query


def test_statistics_persist_after_reopen_and_are_recomputed_after_load(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.create(COMMENT)
    for n, id in enumerate("ab", 1):
        warehouse.append(COMMENT, make_comments_df(warehouse.spark, comment(id)))
        planning.analyze(warehouse, [COMMENT])
        assert (
            planning.estimate_row_count(
                Warehouse(warehouse.spark, str(tmp_path)).read(COMMENT)
            )
            == n
        )


def test_storage_report_total_equals_sum_of_tables(spark, data_dir):
    total, *tables = storage_report(spark, data_dir).collect()
    assert {row.table_name for row in tables} == {"comment", "submission", "subreddit"}
    assert tuple(total) == (
        "all",
        *map(sum, zip(*[row[1:] for row in tables], strict=True)),
    )
    assert [row.table_name for row in tables if row.index_bytes] == ["comment"]


def test_rebuild_trial_table_overwrites_existing_rows(spark, warehouse):
    trial.rebuild_trial_table(make_comments_df(spark, comment("old")), warehouse)
    trial.rebuild_trial_table(make_comments_df(spark, comment("new")), warehouse)
    assert_rows(spark.table(warehouse.sql_name(COMMENT_TRIAL)).select("id"), ["new"])


def test_sample_keeps_ten_percent_of_threads_intact_and_is_deterministic(
    spark, data_dir
):
    comments = Snapshot(spark, data_dir).comments
    thread_sizes = row_counts(comments, "submission_id")
    sampled = row_counts(sample_trial_table(spark, data_dir, seed=1), "submission_id")
    assert abs(len(sampled) - len(thread_sizes) / 10) <= 1.5 * math.sqrt(
        len(thread_sizes)
    )
    assert all(thread_sizes[thread] == size for thread, size in sampled.items())

    one_per_thread = comments.dropDuplicates(["submission_id"]).repartition(5)
    assert set(
        row_counts(trial.sample_threads(one_per_thread, 0.1, 1), "submission_id")
    ) == set(sampled)
    assert set(
        row_counts(trial.sample_threads(comments, 0.1, 2), "submission_id")
    ) != set(sampled)


def test_orphan_moves_to_linked_table_once_its_submission_exists(spark, warehouse):
    comments = make_comments_df(
        spark,
        comment("a"),
        comment("b", submission_id="s2"),
        comment("c", subreddit=None),
    )
    for submission_ids, linked_ids, orphan_ids in [
        (["s1"], "a", "bc"),
        (["s1", "s2"], "ab", "c"),
    ]:
        submissions = make_df(spark, map(submission, submission_ids), SUBMISSION.schema)
        subreddits = make_df(spark, PETS, SUBREDDIT.schema)
        linked_df = split_linked_comments(comments, submissions, subreddits, warehouse)
        assert_rows(linked_df.select("id"), linked_ids)
        assert_rows(warehouse.read(COMMENT_ORPHAN).select("id"), orphan_ids)


def test_failed_rerun_leaves_each_comment_in_exactly_one_table(spark, warehouse):
    comments = make_comments_df(
        spark, comment("a"), comment("b", submission_id="s2")
    ).repartition(2)
    subreddits = make_df(spark, PETS, SUBREDDIT.schema)
    s1_df, s2_df = (
        make_df(spark, [submission(id)], SUBMISSION.schema) for id in ("s1", "s2")
    )
    split_linked_comments(comments, s1_df, subreddits, warehouse)

    failing_df = comments.withColumn(
        "score", F.when(F.col("id") == "b", F.raise_error("lost"))
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        split_linked_comments(failing_df, s2_df, subreddits, warehouse)
    assert_rows(spark.table(warehouse.sql_name(COMMENT_LINKED)).select("id"), "a")
    assert_rows(spark.table(warehouse.sql_name(COMMENT_ORPHAN)).select("id"), "b")


def test_merge_quarantines_invalid_rows_once_with_rejection_reasons(spark, warehouse):
    def make_staged_row(id, **overrides):
        return submission(id) | dict.fromkeys(SUBMISSION_FLAGS, 1) | overrides

    staged = [
        *[make_staged_row("twice")] * 2,
        *[make_staged_row("stored", score=score) for score in (1, 2)],
        *[make_staged_row("torn", score=score) for score in (1, 2)],
        *[make_staged_row("half", pinned=flag) for flag in (0, 2)],
        make_staged_row(None, subreddit="Pets"),
    ]
    warehouse.replace(SUBREDDIT, make_df(spark, PETS, SUBREDDIT.schema))
    warehouse.replace(
        SUBMISSION, make_df(spark, [submission("stored")], SUBMISSION.schema)
    )
    staged = make_df(spark, staged, SCHEMAS["staged_submissions"])

    merged_df = merge_submissions(staged, warehouse)
    assert_rows(merged_df.select("id", "pinned"), [("twice", True), ("half", False)])
    assert merge_submissions(staged, warehouse).isEmpty()
    assert row_counts(warehouse.read(REJECTED_SUBMISSION), "id", "reason") == {
        ("torn", "conflict"): 2,
        ("half", "flag:pinned"): 1,
        (None, "not_null:id,foreign_key:subreddit"): 1,
    }
