"""Tests for loading dumps into the warehouse. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from forumlake.ingest import loader
from forumlake.ingest.budget import ErrorBudgetExceeded
from forumlake.ingest.intake import split_valid_and_rejected
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, CORE_TABLES, REJECTED_LINE, SUBMISSION, SUBREDDIT
from tests.support import (
    assert_rows,
    row_counts,
    make_dumps,
    make_df,
    json_record,
    zstd_frame,
)

FILES = {
    "RC_2022-01.zst": [
        json_record("c1", body="first", link_id="t3_s2", score=101),
        json_record("c1", body="a later copy"),
        '{"id":"c2","body":',
        '{"id":"c2","body":',
        "",
    ],
    "RC_2022-02": [
        json_record("c1", body="next month"),
        json_record("c3", link_id="t3_gone"),
        "{}",
    ],
    "RS_2022-01": [
        json_record("s1", subreddit="pets", subreddit_subscribers=10, created_utc=5),
        json_record("s1", subreddit="Pets", subreddit_subscribers=7),
    ],
    "RS_2022-02.zst": [
        json_record("s2", subreddit="pets", subreddit_subscribers=99, created_utc=9)
    ],
    "checksums.txt": [json_record("never loaded")],
}


@pytest.fixture
def dump_folder(tmp_path) -> str:
    folder = tmp_path / "dumps"
    folder.mkdir()
    for name, lines in FILES.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            zstd_frame(content) if name.endswith(".zst") else content
        )
    return str(folder)


def assert_fully_loaded(warehouse: Warehouse) -> None:
    comments = warehouse.read(COMMENT).select("id", "text", "submission_id")
    assert_rows(comments, [("c1", "first", "s2"), ("c3", "", "gone")])
    submissions = warehouse.read(SUBMISSION).select("id", "subreddit")
    assert_rows(submissions, [("s1", "pets"), ("s2", "pets")])
    assert_rows(warehouse.read(SUBREDDIT), [("pets", "", 10, ""), ("Pets", "", 7, "")])
    assert row_counts(warehouse.read(REJECTED_LINE), "reason") == {
        "malformed": 2,
        "empty_id": 1,
    }


@pytest.mark.parametrize("buckets", [None, 3])
def test_load_folder_is_idempotent(spark, dump_folder, tmp_path, caplog, buckets):
    root = str(tmp_path / "warehouse")
    first_load = loader.load_folder(
        dump_folder, Warehouse(spark, root, buckets=buckets)
    )
    assert first_load.n_offered == {COMMENT: 4, SUBMISSION: 3, SUBREDDIT: 3}
    assert first_load.n_bad == 3
    assert "checksums.txt" in caplog.text

    reopened = Warehouse(spark, root)
    second_load = loader.load_folder(dump_folder, reopened)
    assert [df.count() for df in first_load.inserted.values()] == [2, 2, 2]
    assert [df.count() for df in second_load.inserted.values()] == [0, 0, 0]
    assert_fully_loaded(reopened)


def test_incremental_monthly_loads_match_full_load(dump_folder, warehouse):
    january_load = loader.load_folder(dump_folder, warehouse, month="2022-01")
    assert list(row_counts(january_load.inserted[COMMENT], "id")) == ["c1"]
    loader.load_folder(dump_folder, warehouse, month="2022-02")
    assert_fully_loaded(warehouse)


def test_interrupted_load_leaves_tables_readable_and_completes_on_retry(
    spark, warehouse
):
    def interrupt(_table):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        loader.load(make_dumps(spark, FILES), warehouse, on_table_written=interrupt)
    assert [warehouse.read(table).count() for table in CORE_TABLES] == [2, 0, 2]

    loader.load(make_dumps(spark, FILES), warehouse)
    assert_fully_loaded(warehouse)


def test_load_succeeds_at_error_budget_and_leaves_core_tables_unchanged_above_it(
    spark, warehouse
):
    def make_bad_dumps(id: str, n_bad: int):
        files = {"RC_2022-01": ["?"] * 5_000, "RS_2022-01": ["!"] * (n_bad - 5_000)}
        return make_dumps(
            spark,
            {f"{name}_{id}": [json_record(id), *bad] for name, bad in files.items()},
        )

    loader.load(make_bad_dumps("kept", 10_000), warehouse)
    with pytest.raises(ErrorBudgetExceeded, match="10001 bad lines"):
        loader.load(make_bad_dumps("refused", 10_001), warehouse)
    assert [warehouse.read(table).count() for table in CORE_TABLES] == [1, 1, 1]
    assert warehouse.read(REJECTED_LINE).count() == 20_001


def test_every_non_empty_line_is_accepted_or_quarantined(spark, warehouse, tmp_path):
    split_valid_and_rejected(
        make_dumps(spark, FILES), warehouse, str(tmp_path / "accepted")
    )
    assert row_counts(spark.read.parquet(str(tmp_path / "accepted/comment")), "id") == {
        "c1": 3,
        "c3": 1,
    }
    assert spark.read.parquet(str(tmp_path / "accepted/submission")).count() == 3
    assert row_counts(warehouse.read(REJECTED_LINE), "line") == {
        '{"id":"c2","body":': 2,
        "{}": 1,
    }


def test_refresh_subreddits_upserts_latest_attributes_and_is_idempotent(
    spark, warehouse
):
    existing_rows = [("pets", "", None, ""), ("silent", None, None, None)]
    warehouse.replace(SUBREDDIT, make_df(spark, existing_rows, SUBREDDIT.schema))
    assert_rows(
        loader.refresh_subreddits(make_dumps(spark, FILES), warehouse).drop(
            "id", "type"
        ),
        [("pets", 99, "updated"), ("Pets", 7, "inserted"), ("silent", None, "kept")],
    )
    second_refresh = loader.refresh_subreddits(make_dumps(spark, FILES), warehouse)
    assert row_counts(second_refresh, "action") == {"kept": 3}
