"""Each stream receives its input in randomly ordered batches and is restarted after every batch.

Before one restart, the latest checkpoint commit is deleted to simulate a crash just after that
batch's output was written. Spark then replays the batch.
"""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forumlake.maintenance import planning
from forumlake.plans.plain_sql import load_reference_sql
from forumlake.sources.snapshot import SCHEMAS, Snapshot
from forumlake.storage.coverage import IndexCoverage
from forumlake.storage.warehouse import Warehouse
from forumlake.streaming import sinks
from forumlake.streaming.activity import DailyActivity, SubredditTotals
from forumlake.streaming.alerts import SearchAlerts
from forumlake.streaming.ingest import DumpWatcher
from forumlake.streaming.links import CommentLinker
from forumlake.streaming.sessions import AuthorSessions
from forumlake.tables import (
    COMMENT,
    LONG,
    POSTING,
    REJECTED_LINE,
    STRING,
    SUBREDDIT,
    struct_of,
)
from tests import support
from tests.awkward_archive import write_edge_case_archive
from tests.support import (
    assert_rows,
    comment,
    append_parquet_file,
    make_df,
    json_record,
    submission,
    zstd_frame,
)
from tests.test_commits import reopen_warehouse
from tests.test_housekeeping import INDEXES, assert_author_lookups, write_with_indexes

N_BATCHES = 4


def delete_last_commit(job) -> None:
    commits_dir = Path(job.folder) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Snapshot:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(folder)
    return Snapshot(spark, str(folder))


@pytest.fixture
def inbox(spark, tmp_path) -> Snapshot:
    return Snapshot(spark, str(tmp_path))


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_COMPACTION", 2)


def append_to_inbox(inbox: Snapshot, table_name: str, rows) -> None:
    append_parquet_file(Path(inbox.path(table_name)), rows, SCHEMAS[table_name])


@pytest.mark.parametrize(
    ("job_class", "inputs", "expected"),
    [
        (SubredditTotals, ["forum_comments"], "stream_subreddit_totals"),
        (DailyActivity, ["dump_lines"], "stream_daily_activity"),
        (SearchAlerts, ["dump_lines"], "stream_search_alerts"),
        (
            CommentLinker,
            ["forum_comments", "forum_submissions"],
            "stream_link_comments",
        ),
        (AuthorSessions, ["forum_comments"], "stream_author_sessions"),
    ],
)
def test_stream_matches_batch_across_restarts(
    spark, source, inbox, job_class, inputs, expected
):
    tables = {name: pq.read_table(source.path(name)).to_pylist() for name in inputs}
    for rows in tables.values():
        random.Random(2).shuffle(rows)
    search_args = [source.read("saved_searches"), source.stop_words()]

    for batch_index in range(N_BATCHES):
        for name, rows in tables.items():
            append_to_inbox(inbox, name, rows[batch_index::N_BATCHES])
        job = job_class(spark, f"{inbox.folder}/job")
        streams = map(inbox.stream, inputs)
        job.start(
            *streams, *(search_args if job_class is SearchAlerts else [])
        ).awaitTermination()
        assert not job.read().isEmpty()
        if batch_index == 2:
            delete_last_commit(job)

    batch_result = (
        support.connect_duckdb(source.folder)
        .sql(load_reference_sql(expected))
        .to_arrow_table()
    )
    support.assert_same_table(job.read().toArrow(), batch_result)


def test_search_alerts_match_reference_sql_without_broadcast(
    spark, source, inbox, no_broadcast
):
    lines = pq.read_table(source.path("dump_lines")).to_pylist()
    search_args = source.read("saved_searches"), source.stop_words()
    job = SearchAlerts(spark, f"{inbox.folder}/job")
    for batch in (lines[::2], lines):
        append_to_inbox(inbox, "dump_lines", batch)
        job.start(
            inbox.stream("dump_lines"), *search_args, most_broadcast_bytes=0
        ).awaitTermination()
        delete_last_commit(job)
    expected = (
        support.connect_duckdb(source.folder)
        .sql(load_reference_sql("stream_search_alerts"))
        .to_arrow_table()
    )
    support.assert_same_table(job.read().toArrow(), expected)


def test_search_terms_do_not_match_across_comment_versions(spark, inbox):
    texts = [
        ("a", "red"),
        ("a", "fox"),
        ("b", "red"),
        ("b", "red"),
        *[("c", "red fox")] * 2,
    ]
    lines = support.number_lines(
        {"RC_2022-01": [json_record(id, body=text) for id, text in texts]}
    )
    append_to_inbox(inbox, "dump_lines", lines)
    searches = make_df(spark, [(1, "red fox")], SCHEMAS["saved_searches"])
    job = SearchAlerts(spark, f"{inbox.folder}/job")
    job.start(
        inbox.stream("dump_lines"), searches, [], most_broadcast_bytes=0
    ).awaitTermination()
    assert_rows(job.read(), [(1, "c")])


def test_state_lookup_pushes_down_batch_key_filters(spark, tmp_path, no_broadcast):
    def make_keys_df(numbers):
        return make_df(spark, [(f"{n:04d}",) for n in numbers], "key string")

    table = sinks.AppendTable(
        spark, str(tmp_path), struct_of({"key": STRING}), key="key"
    )
    table.commit(0, make_keys_df(range(3_000)))
    table.commit(1, make_keys_df(range(3_000, 6_000)))

    point_lookup_df = table.read_matching(make_keys_df([7, 7]))
    assert len({Path(file).parent.name for file in point_lookup_df.inputFiles()}) == 1
    assert "EqualTo(key,0007)" in support.get_executed_plan(point_lookup_df)
    assert_rows(point_lookup_df, ["0007"])

    range_lookup_df = table.read_matching(make_keys_df(range(2_500, 4_000)), before=1)
    assert "GreaterThanOrEqual(key,2500)" in support.get_executed_plan(range_lookup_df)
    assert "BroadcastHashJoin" in support.get_executed_plan(range_lookup_df)
    assert range_lookup_df.count() == 500


def test_late_comment_merges_two_sessions(spark, inbox):
    job = AuthorSessions(spark, f"{inbox.folder}/job")
    steps = [
        (
            [1_000, 4_600, 6_401],
            [(1_000, 1_000, 1), (4_600, 4_600, 1), (6_401, 6_401, 1)],
        ),
        ([2_800], [(1_000, 4_600, 3), (6_401, 6_401, 1)]),
        ([500, 4_600], [(500, 4_600, 5), (6_401, 6_401, 1)]),
    ]
    for times, expected in steps:
        append_to_inbox(
            inbox, "forum_comments", [comment("c", created_utc=time) for time in times]
        )
        job.start(inbox.stream("forum_comments")).awaitTermination()
        assert_rows(job.read().select("start_utc", "end_utc", "n_comments"), expected)


def test_very_late_comment_reads_only_its_authors_session_partition(spark, inbox):
    job = AuthorSessions(spark, f"{inbox.folder}/job")
    comments = [
        comment(f"c{n}", author=f"user{n}", created_utc=5_000) for n in range(200)
    ]
    append_to_inbox(inbox, "forum_comments", comments)
    job.start(inbox.stream("forum_comments")).awaitTermination()
    unrelated_files = {
        path: path.read_bytes()
        for path in Path(job.folder, "sessions").rglob("*.parquet")
        if "user7" not in pq.ParquetFile(path).read()["author"].to_pylist()
    }
    assert len(unrelated_files) == 15

    # Corrupt the unrelated files so that the batch fails if it reads any of them.
    for path, content in unrelated_files.items():
        path.write_bytes(bytes(len(content)))
    append_to_inbox(
        inbox, "forum_comments", [comment("late", author="user7", created_utc=4_000)]
    )
    job.start(inbox.stream("forum_comments")).awaitTermination()
    for path, content in unrelated_files.items():
        path.write_bytes(content)

    expected = [
        (f"user{n}", 4_000, 2) if n == 7 else (f"user{n}", 5_000, 1) for n in range(200)
    ]
    assert_rows(job.read().select("author", "start_utc", "n_comments"), expected)


def test_key_lookup_includes_unpartitioned_changes(spark, tmp_path):
    schema = struct_of({"name": STRING, "n": LONG})
    unpartitioned_table = sinks.UpsertTable(spark, str(tmp_path), schema, ["name"])
    unpartitioned_table.commit(
        0, make_df(spark, [("a", 1), ("b", 1), ("c", 1)], schema)
    )
    partitioned_table = sinks.UpsertTable(
        spark, str(tmp_path), schema, ["name"], found_by="name"
    )
    partitioned_table.commit(1, make_df(spark, [("b", 2)], schema))
    keys_df = make_df(spark, [("a", 0), ("b", 0)], schema)
    assert_rows(partitioned_table.read(matching=keys_df), [("a", 1), ("b", 2)])


def test_running_stream_buffers_orphan_comment_until_submission_arrives(spark, inbox):
    append_to_inbox(
        inbox, "forum_comments", [comment("early", created_utc=support.NEW_YEAR + 60)]
    )
    append_to_inbox(inbox, "forum_submissions", [])
    job = CommentLinker(spark, f"{inbox.folder}/job", interval="100 milliseconds")
    query = job.start(inbox.stream("forum_comments"), inbox.stream("forum_submissions"))
    try:
        query.processAllAvailable()
        assert_rows(job.waiting().select("comment_id"), ["early"])
        for title in ("first", "sent again"):
            append_to_inbox(inbox, "forum_submissions", [submission("s1", title=title)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("early", "s1", "first", 60)])
    assert job.waiting().isEmpty()


def test_indexes_catch_up_after_stream_is_interrupted_before_index_commit(
    spark, tmp_path
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    write_with_indexes(warehouse, [comment("a")])
    planning.analyze(warehouse, [COMMENT])
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()

    def ingest_dump(file_name: str, ids: str, **options) -> None:
        lines = [
            json_record(id, body="hello", author="ann", subreddit="pets") for id in ids
        ]
        (dumps_dir / file_name).write_bytes(zstd_frame("\n".join(lines).encode()))
        watcher = DumpWatcher(warehouse.spark, str(tmp_path / "job"))
        watcher.start(
            str(dumps_dir), reopen_warehouse(warehouse), **options
        ).awaitTermination()

    with support.stop_at_commit(POSTING):
        ingest_dump("RC_2022-01.zst", "ab")
    assert not IndexCoverage(warehouse, POSTING).is_current
    ingest_dump("RC_2022-02.zst", "bc", compact_every=2)

    assert all(IndexCoverage(warehouse, index).is_current for index in INDEXES)
    assert not warehouse.superseded_folders(INDEXES)
    for index in INDEXES:
        assert_rows(warehouse.read(index).select("id"), "abc")
    assert len(warehouse.manifest(COMMENT).files) == 1
    assert planning.estimate_row_count(warehouse.read(COMMENT)) == 3
    assert_author_lookups(warehouse, "abc")


def test_watcher_ingests_dump_files_as_they_arrive(spark, warehouse, tmp_path):
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    watcher = DumpWatcher(spark, str(tmp_path / "job"))
    january_dump = json_record("a", body="first") + "\n{}"
    (dumps_dir / "RC_2022-01.zst").write_bytes(zstd_frame(january_dump.encode()))
    watcher.start(str(dumps_dir), warehouse).awaitTermination()
    delete_last_commit(watcher)

    (dumps_dir / "RC_2022-02").write_text(
        f"{json_record('a', body='again')}\n{json_record('b')}"
    )
    (dumps_dir / "RS_2022-02 old").write_text(json_record("s", subreddit="pets"))
    os.utime(dumps_dir / "RS_2022-02 old", (support.NEW_YEAR, support.NEW_YEAR))
    watcher.start(str(dumps_dir), warehouse).awaitTermination()

    assert_rows(
        warehouse.read(COMMENT).select("id", "text"), [("a", "first"), ("b", "")]
    )
    assert_rows(warehouse.read(SUBREDDIT).select("name"), ["pets"])
    assert_rows(warehouse.read(REJECTED_LINE).select("line"), ["{}"])

    (dumps_dir / "RC_2022-03").write_text(f"{{}}\n{{}}\n{json_record('c')}")
    with pytest.raises(StreamingQueryException, match="2 bad lines exceed"):
        watcher.start(str(dumps_dir), warehouse, budget=1).awaitTermination()
    assert warehouse.read(COMMENT).count() == 2


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    schema = struct_of({"key": STRING, "n": LONG})
    table = sinks.UpsertTable(spark, str(tmp_path), schema, ["key"])
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", 2, False), ("b", 1, True)],
        [(None, 3, False)],
        [("b", 4, False)],
    ]
    assert_rows(table.read(), [])
    for batch_id in (0, 1, 2, 2, 3):
        changes = make_df(
            spark, batches[batch_id], "key string, n long, is_removed boolean"
        )
        table.commit(batch_id, changes)
    assert_rows(table.read(), [("a", 2), ("b", 4), (None, 3)])
    assert_rows(table.read(before=2), [("a", 2), (None, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
