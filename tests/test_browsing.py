"""Tests for jobs with nondeterministic row selection and for the plans of common queries."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from forumlake.plans.console import jobs
from forumlake.plans.decoding import jobs as decoding
from forumlake.sources.archives import LINE_SCHEMA
from forumlake.sources.snapshot import Snapshot
from tests.support import (
    assert_rows,
    row_counts,
    append_parquet_file,
    number_lines,
    get_executed_plan,
    json_record,
    settings,
)


def test_preview_returns_100_stored_rows_per_table(spark, data_dir):
    preview = jobs.preview_tables(spark, data_dir).collect()
    for table, df in Snapshot(spark, data_dir).core_tables.items():
        stored = {row[table.key]: row for row in df.toArrow().to_pylist()}
        actual = {
            r.row_key: json.loads(r.row_json)
            for r in preview
            if r.table_name == table.name
        }
        assert len(actual) == 100
        assert all(
            dict.fromkeys(table.columns) | row == stored[key]
            for key, row in actual.items()
        )
    assert len(preview) == 300


def test_spot_checks_return_stored_values(spark, data_dir):
    stored = pq.read_table(f"{data_dir}/forum_comments.parquet").to_pylist()
    authors = row_counts(jobs.distinct_authors(spark, data_dir))
    assert len(authors) == authors.total() == 100
    assert set(authors) <= {row["author"] for row in stored}

    timestamped_rows = row_counts(jobs.filter_known_time(spark, data_dir))
    assert len(timestamped_rows) == timestamped_rows.total() == 10
    assert set(timestamped_rows) <= {
        tuple(row.values()) for row in stored if row["created_utc"]
    }


def test_decodes_raw_fields_with_and_without_defaults(spark, tmp_path):
    files = {
        "RC_2022-01": [
            json_record("c\0", link_id="t3_s", created_utc="soon"),
            json_record("x", score="7"),
        ],
        "RS_2022-01": [json_record(None, over_18=True, created_utc=17.5)],
    }
    append_parquet_file(
        tmp_path / "dump_lines.parquet", number_lines(files), LINE_SCHEMA
    )
    raw_row = ("RC_2022-01", 1, "c\0", None, "t3_s", None, None, None, None, "soon")
    assert_rows(decoding.parse_comments(spark, str(tmp_path)), [raw_row])
    filled_row = ("RC_2022-01", 1, "c\0", "", "t3_s", "", "", "", 0, "soon")
    assert_rows(decoding.fill_defaults(spark, str(tmp_path)), [filled_row])

    submissions_df = decoding.parse_submissions(spark, str(tmp_path)).drop(
        "file_name", "line_no"
    )
    assert len(submissions_df.columns) == 24
    assert_rows(
        submissions_df.select("id", "over_18", "created_utc"), [(None, True, "17.5")]
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(jobs.project_high_score(spark, data_dir, "pets", 7))
    assert "EqualTo(subreddit,pets), GreaterThan(score,7)" in plan
    assert "ReadSchema: struct<text:string,subreddit:string,score:bigint>" in plan


@pytest.mark.parametrize("job", [jobs.top_by_score, jobs.last_by_id, jobs.top_authors])
def test_top_k_avoids_full_sort(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
