"""Tests for compaction, repairs, erasure and space reclamation, including interrupted runs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forumlake.analytics.reading_order import store_threads
from forumlake.ingest.loader import load
from forumlake.maintenance import layout, upkeep
from forumlake.maintenance.compaction import compact
from forumlake.maintenance.erasure import erase_authors
from forumlake.plans.housekeeping.jobs import reclaim_space
from forumlake.search.index import SearchIndex
from forumlake.sources.snapshot import Snapshot
from forumlake.storage import files
from forumlake.storage.coverage import IndexCoverage
from forumlake.storage.row_changes import update_rows
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    COMMENT,
    COMMENT_BY_AUTHOR,
    COMMENT_PARTITIONED,
    COMMENT_TRIAL,
    POSTING,
    SUBMISSION,
    THREAD_ENTRY,
)
from tests import support
from tests.support import (
    assert_rows,
    row_counts,
    comment,
    make_comments_df,
    get_table_files,
    make_df,
    stop_at_commit,
)
from tests.test_commits import read_from_catalog, reopen_warehouse
from tests.test_warehouse import assert_ids, make_comments_with_ids

INDEXES = (COMMENT_BY_AUTHOR, COMMENT_PARTITIONED, POSTING)


def write_with_indexes(
    warehouse: Warehouse, first_batch: list[dict], *later_batches: list[dict]
) -> None:
    """Write one file per batch of comments, maintaining two table copies and a search index."""
    comments = warehouse.replace(
        COMMENT, make_comments_df(warehouse.spark, *first_batch).coalesce(1)
    )
    layout.cluster_copies({COMMENT: comments}, warehouse, [COMMENT_BY_AUTHOR])
    layout.partition_comments(comments, ["pets"], warehouse)
    SearchIndex.build(comments, [], warehouse, shards=2)
    for batch in later_batches:
        warehouse.append(COMMENT, make_comments_df(warehouse.spark, *batch).coalesce(1))
        upkeep.refresh_indexes(warehouse)


def assert_author_lookups(warehouse: Warehouse, expected, column: str = "id") -> None:
    """Assert that every access path returns the expected rows for author `ann`."""
    lookup_dfs = (
        read_from_catalog(warehouse),
        layout.look_up(warehouse, COMMENT, author="ann"),
        layout.read_subreddit_partition(warehouse, "pets"),
        SearchIndex(warehouse).search("hello"),
    )
    for df in lookup_dfs:
        assert_rows(df.where("author = 'ann'").select(column), expected)


def files_on_disk(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))


def referenced_files(warehouse: Warehouse) -> set[Path]:
    return {
        path
        for table in warehouse.tables()
        for path in get_table_files(warehouse, table)
    }


def to_local_paths(unreferenced_files) -> set[Path]:
    return {Path(file.path.removeprefix("file:")) for file in unreferenced_files}


def all_stored_text(warehouse: Warehouse) -> str:
    return str(
        [pq.ParquetFile(path).read().to_pylist() for path in files_on_disk(warehouse)]
    )


def test_compaction_preserves_rows_and_skips_large_files(spark, data_dir, warehouse):
    comments = Snapshot(spark, data_dir).comments
    warehouse.replace(COMMENT, comments.where("hash(id) < 0").coalesce(1))
    (large_file,) = get_table_files(warehouse, COMMENT)
    warehouse.append(COMMENT, comments.where("hash(id) >= 0").repartition(20))
    target_bytes = large_file.stat().st_size // 2
    with support.unreadable([large_file]):
        (result,) = compact(warehouse, target_bytes)

    compacted_files = get_table_files(warehouse, COMMENT) - {large_file}
    assert (result.n_files_before, result.n_files_after) == (
        21,
        len(compacted_files) + 1,
    )
    assert 2 <= len(compacted_files) <= 4
    assert max(path.stat().st_size for path in compacted_files) <= target_bytes
    assert files_on_disk(warehouse) == compacted_files | {large_file}
    assert len(result.replaced.freed) >= 20
    assert row_counts(read_from_catalog(reopen_warehouse(warehouse))) == row_counts(
        comments
    )

    manifest = warehouse.manifest(COMMENT)
    compact(warehouse, target_bytes)
    assert warehouse.manifest(COMMENT) == manifest


@pytest.mark.parametrize("buckets", [None, 2])
def test_indexes_stay_valid_after_interrupted_compaction_and_retry(
    spark, tmp_path, buckets
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=buckets)
    write_with_indexes(
        warehouse, [comment("a"), comment("b")], [comment("c"), comment("d")]
    )
    for id in "ef":
        warehouse.append(COMMENT, make_comments_with_ids(spark, id))
    posting_files = get_table_files(warehouse, POSTING)
    with stop_at_commit(POSTING):
        compact(warehouse)
    assert get_table_files(warehouse, POSTING) == posting_files
    assert not any(IndexCoverage(warehouse, index).is_stale for index in INDEXES)
    assert_author_lookups(warehouse, "abcdef")

    dumps = support.make_dumps(
        spark, {"RC_2023-01": [support.json_record("a"), support.json_record("z")]}
    )
    assert_ids(load(dumps, warehouse, [COMMENT]).inserted[COMMENT], "z")
    upkeep.refresh_indexes(warehouse)
    compact(warehouse)
    assert len(get_table_files(warehouse, COMMENT)) == (buckets or 1)
    assert [len(get_table_files(warehouse, index)) for index in INDEXES] == [1, 2, 1]
    assert all(IndexCoverage(warehouse, index).is_current for index in INDEXES)
    assert not warehouse.superseded_folders()
    assert_author_lookups(reopen_warehouse(warehouse), "abcdef")
    assert_ids(warehouse.read(COMMENT).where("id = 'c'"), "c")


def test_search_index_reflects_updated_text(spark, warehouse, no_broadcast):
    write_with_indexes(warehouse, [comment("a"), comment("b", text="goodbye")])
    updates = make_df(
        spark, [("a", "farewell"), ("b", "hello")], "id string, text string"
    )
    update_rows(warehouse, COMMENT, updates)
    assert_ids(SearchIndex(warehouse).search("hello"), "b")
    upkeep.refresh_indexes(warehouse)
    assert_rows(SearchIndex(warehouse).postings(), [("farewel", "a"), ("hello", "b")])


def test_erasure_purges_rows_from_all_files_after_interrupted_runs(spark, warehouse):
    others = [
        comment(id, author=name) for id, name in zip("xyz", ["Ann", "ann ", None])
    ]
    secret = comment("secret1", text="hello secret")
    warehouse.replace(COMMENT, make_comments_df(spark, secret))
    write_with_indexes(warehouse, [secret, others[0]], others[1:])
    posts = [
        support.submission("s1", author="ann", title="secret"),
        support.submission("s2"),
    ]
    submissions = warehouse.replace(
        SUBMISSION, make_df(spark, posts, SUBMISSION.schema)
    )
    store_threads(warehouse.read(COMMENT), submissions, warehouse)
    warehouse.replace(COMMENT_TRIAL, warehouse.read(COMMENT))
    unaffected_file = max(get_table_files(warehouse, COMMENT))

    for table in (SUBMISSION, POSTING):
        with stop_at_commit(table):
            erase_authors(warehouse, ["ann"])
        assert_author_lookups(warehouse, [])
    assert erase_authors(warehouse, ["ann", "nobody"]).is_complete
    assert "secret" not in all_stored_text(warehouse)
    assert files_on_disk(warehouse) == referenced_files(warehouse) > {unaffected_file}
    for table in (COMMENT, COMMENT_BY_AUTHOR, COMMENT_TRIAL):
        assert_rows(warehouse.read(table), [tuple(row.values()) for row in others])
    assert_rows(SearchIndex(warehouse).postings(), [("hello", id) for id in "xyz"])
    assert_ids(warehouse.read(THREAD_ENTRY), "xyz")
    assert_ids(warehouse.read(SUBMISSION), ["s2"])

    files_before_rerun = files_on_disk(warehouse)
    assert not any(erase_authors(warehouse, ["ann"]).n_deleted.values())
    assert files_on_disk(warehouse) == files_before_rerun


def test_erasure_is_incomplete_until_files_from_previous_application_are_deleted(
    spark, warehouse, monkeypatch
):
    write_with_indexes(warehouse, [comment("secret"), comment("b", author="bo")])
    previous_files = files_on_disk(warehouse)
    monkeypatch.setattr(files, "_own_files", set())

    erasure = erase_authors(warehouse, ["ann"])
    assert erasure.n_deleted == {COMMENT: 1}
    assert to_local_paths(erasure.left) == previous_files <= files_on_disk(warehouse)
    assert not erase_authors(warehouse, ["ann"]).is_complete
    for path in to_local_paths(erasure.left):
        path.unlink()
    assert erase_authors(warehouse, ["ann"]).is_complete
    assert "secret" not in all_stored_text(warehouse)
    assert_ids(SearchIndex(warehouse).search("hello"), "b")


def test_reclaim_space_keeps_only_live_rows_on_disk(spark, data_dir):
    counts = {
        table.name: df.count()
        for table, df in Snapshot(spark, data_dir).core_tables.items()
    }
    result = reclaim_space(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "boolean",
        *["bigint"] * 4,
    ]
    assert {
        row.store: (*row[1:5], row.bytes_freed > 0) for row in result.collect()
    } == {
        "comment": (True, counts["comment"], 0, 0, True),
        "lookup": (True, counts["comment"], 0, 0, True),
        "trial": (False, counts["comment"], 0, 0, True),
        "submission": (True, *[counts["submission"]] * 3, True),
        "subreddit": (True, *[counts["subreddit"]] * 3, True),
    }
