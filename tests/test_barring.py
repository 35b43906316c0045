"""Tests for the blocklist of erased authors. All names and malformed lines are synthetic."""

from __future__ import annotations

from forumlake.ingest.audit import count_line_outcomes
from forumlake.ingest.exporter import copy_month
from forumlake.ingest.loader import load
from forumlake.maintenance.erasure import erase_authors
from forumlake.quality.constraints import merge_submissions
from forumlake.storage import barring
from forumlake.tables import (
    COMMENT,
    CORE_TABLES,
    REJECTED_LINE,
    SUBMISSION,
    SUBMISSION_FLAGS,
    SUBREDDIT,
)
from tests.support import assert_rows, make_dumps, make_df, json_record, submission
from tests.test_commits import reopen_warehouse
from tests.test_housekeeping import all_stored_text
from tests.test_warehouse import assert_ids

OTHER_AUTHOR_BAD_LINE = (
    '{"id":"c5","author":"bo","body":"\\"author\\":\\"zoë\\"","score":"7"}'
)
DUMPS = {
    "RC_2023-01": [
        json_record("c1", author="zoë", body="secret"),
        json_record("c1", author="[deleted]", body="secret"),
        json_record("c2", author="Zoë"),
        json_record("c3"),
        '{"id":"c4","parent":{"author":"bo"},"author" : "zo\\u00eb","body":"secret, cut sh',
        OTHER_AUTHOR_BAD_LINE,
    ],
    "RS_2023-01": [
        json_record("s1", author="zoë", title="secret", subreddit="pets"),
        json_record("s2", author="bo", subreddit="pets"),
    ],
}


def test_reload_does_not_restore_erased_rows_or_rejected_lines(spark, warehouse):
    dumps = make_dumps(spark, DUMPS)
    load(dumps, warehouse)
    erasure = erase_authors(warehouse, ["zoë"])
    assert erasure.n_deleted == {COMMENT: 1, SUBMISSION: 1, REJECTED_LINE: 1}

    reopened = reopen_warehouse(warehouse)
    load(make_dumps(reopened.spark, DUMPS), reopened)
    assert_ids(warehouse.read(COMMENT), ["c2", "c3"])
    assert_ids(warehouse.read(SUBMISSION), ["s2"])
    assert_rows(warehouse.read(REJECTED_LINE).select("line"), [OTHER_AUTHOR_BAD_LINE])
    assert "secret" not in all_stored_text(warehouse)

    assert barring.unblock_authors(warehouse, ["zoë", "bo"]) == 1
    assert_ids(load(dumps, warehouse, [COMMENT]).inserted[COMMENT], ["c1"])


def test_dry_run_bulk_copy_and_merge_respect_blocklist(spark, warehouse, tmp_path):
    dumps = make_dumps(spark, DUMPS)
    warehouse.replace(
        SUBREDDIT, make_df(spark, [("pets", "t5_1", 1, "public")], SUBREDDIT.schema)
    )
    warehouse.create(*CORE_TABLES)
    barring.block_authors(warehouse, ["zoë"])

    outcomes_df = count_line_outcomes(
        dumps, {t: warehouse.read(t) for t in CORE_TABLES}, warehouse
    )
    counts_df = outcomes_df.select(
        "kind", "n_rejected", "n_repeated", "n_inserted", "n_barred"
    )
    assert_rows(counts_df, [("comment", 2, 1, 2, 1), ("submission", 0, 0, 1, 1)])
    assert_ids(
        copy_month(dumps, "2023-01", warehouse, str(tmp_path / "tsv")), ["c2", "c3"]
    )

    posts_df = make_df(
        spark, [submission("s1", author="zoë"), submission("s2")], SUBMISSION.schema
    )
    staged_df = posts_df.withColumns(
        {name: posts_df[name].cast("int") for name in SUBMISSION_FLAGS}
    )
    assert_ids(merge_submissions(staged_df, warehouse), ["s2"])


def test_drops_blocked_authors_without_broadcast(spark, warehouse, no_broadcast):
    authors = ["ann"] * 200 + ["bo"] * 200 + ["ann ", "", None]
    df = make_df(spark, list(enumerate(authors)), "n long, author string")
    assert barring.drop_blocked_authors(df, warehouse) is df
    barring.block_authors(warehouse, ["ann", "ann"])
    assert_rows(
        barring.drop_blocked_authors(df, warehouse), list(enumerate(authors))[200:]
    )
