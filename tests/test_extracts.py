"""Tests for subreddit extracts. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from forumlake.ingest.budget import ErrorBudgetExceeded
from forumlake.ingest.extracts import get_current_extracts, extract_subreddits
from forumlake.ingest.loader import load_folder
from forumlake.sources.dumps import Dumps
from forumlake.tables import COMMENT
from tests.support import make_dumps, json_record, settings


def read_dump_lines(spark, folder: str) -> list[str]:
    return [row.line for row in sorted(Dumps.at(spark, folder).lines().collect())]


def test_extracts_preserve_raw_lines_in_order_and_are_loadable(
    spark, warehouse, tmp_path
):
    pets = [json_record(str(n % 90), subreddit="pets") for n in range(100)]
    edge_case = ' {"subreddit" : "p\\u0065ts", "id":1.50, "more":["\u2028é"]}\r'
    others = [
        json_record("x", subreddit="Pets"),
        json_record("", subreddit="pets"),
        "",
        json_record("y"),
    ]
    files = {
        "RC_2022-01": pets[:60] + others,
        "RC_2022-02": pets[60:],
        "RS_2022-01": [edge_case],
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folders = extract_subreddits(
            make_dumps(spark, files),
            ["pets", "", "../none"],
            str(tmp_path / "100% ours"),
        )
    assert read_dump_lines(spark, folders["pets"]) == [*pets, edge_case]
    assert read_dump_lines(spark, folders[""]) == [json_record("y")]
    assert read_dump_lines(spark, folders["../none"]) == []
    assert (
        load_folder(folders["pets"], warehouse, month="2022-02").n_offered[COMMENT]
        == 40
    )


def test_rerun_overwrites_extracts_only_on_success(spark, tmp_path):
    def extract(*lines: str) -> None:
        extract_subreddits(
            make_dumps(spark, {"RC_2022-01": lines}), [""], str(tmp_path), budget=1
        )

    extract(json_record("old"))
    extract(json_record("new"), "?")
    with pytest.raises(ErrorBudgetExceeded):
        extract(json_record("refused"), "?", "?")
    assert read_dump_lines(spark, get_current_extracts(spark, str(tmp_path))[""]) == [
        json_record("new")
    ]
