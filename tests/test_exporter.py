"""Tests for TSV exports. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from forumlake.ingest.budget import ErrorBudgetExceeded
from forumlake.ingest.exporter import copy_month, export_tsv
from forumlake.sources.records import COMMENTS
from forumlake.sources.tsv import read_tsv, write_tsv
from forumlake.tables import COMMENT, LONG, STRING, struct_of
from tests.support import (
    assert_rows,
    row_counts,
    comment,
    make_comments_df,
    make_dumps,
    make_df,
    json_record,
    settings,
)


def read_output_text(folder) -> str:
    return b"".join(path.read_bytes() for path in folder.glob("part-*")).decode()


@pytest.mark.parametrize(("zero_time", "time"), [(False, "17"), (True, "0")])
def test_each_record_is_one_unquoted_line(spark, tmp_path, zero_time, time):
    line = json_record(
        "#1", body=' "a"\r\n\tb\\é ', link_id="t3_s", score=-2, created_utc=17.5
    )
    dumps = make_dumps(
        spark, {"RC_2022-01": [line, line, "?"], "RS_2022-01": [json_record("s")]}
    )
    export_tsv(dumps, COMMENTS, str(tmp_path / "out"), zero_time=zero_time)
    assert (
        read_output_text(tmp_path / "out")
        == f"#1\t a   b é \ts\t\t\t\t-2\t{time}\n" * 2
    )


def test_edge_case_values_round_trip(spark, tmp_path):
    values = [
        "",
        " ",
        "#x",
        "null",
        "'",
        "a,b",
        "\1\x0b\x0c\x1a",
        "\u2028\x85\uffff",
        "🙂" * 40_000,
    ]
    rows = [(first, last) for first in [*values, "\ufeffx"] for last in values]
    df = make_df(
        spark, [(first, 0, last) for first, last in rows], "a string, n long, b string"
    )
    write_tsv(df, str(tmp_path / "out"))
    assert_rows(read_tsv(spark, str(tmp_path / "out"), df.schema).drop("n"), rows)


def test_read_preserves_leading_bom_in_multi_split_file(spark, tmp_path):
    lines_by_file = {
        "only": ["\ufeffx"],
        "plain": ["x"],
        "long": [f"\ufeff\ufeff{n}" for n in range(200)],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = read_tsv(spark, str(tmp_path), struct_of({"text": STRING}))
        assert_rows(df, [line for lines in lines_by_file.values() for line in lines])


def test_null_is_written_as_bulk_copy_null_marker(spark, tmp_path):
    df = make_df(spark, [(None, None, "")], "a string, n long, b string")
    write_tsv(df, str(tmp_path / "out"))
    assert read_output_text(tmp_path / "out") == "\\N\t\\N\t\n"
    assert_rows(read_tsv(spark, str(tmp_path / "out"), df.schema), [(None, None, "")])


@pytest.mark.parametrize("line", ["a", "a\t1\tb", "a\tone"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, line):
    (tmp_path / "rows").write_text(line)
    with pytest.raises(SparkRuntimeException, match="doesn't fit"):
        read_tsv(spark, str(tmp_path), struct_of({"a": STRING, "n": LONG})).collect()


def test_error_budget_is_per_file_and_failed_export_leaves_no_output(spark, tmp_path):
    files = {"RC_2022-01": ["?", "?", json_record("a")], "RC_2022-02": ["?", "?"]}
    export_tsv(make_dumps(spark, files), COMMENTS, str(tmp_path / "kept"), budget=2)
    assert read_output_text(tmp_path / "kept").startswith("a\t")

    files["RC_2022-02"].append("?")
    with pytest.raises(ErrorBudgetExceeded, match="3 bad lines in RC_2022-02"):
        export_tsv(
            make_dumps(spark, files), COMMENTS, str(tmp_path / "refused"), budget=2
        )
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_existing_folder_is_never_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        export_tsv(
            make_dumps(spark, {"RC_2022-01": [json_record("a")]}),
            COMMENTS,
            str(tmp_path),
        )
    assert (tmp_path / "precious").read_text() == "keep"


def test_bulk_copy_deduplicates_on_sanitized_id(spark, tmp_path, warehouse):
    january_lines = [json_record('a"', body="first"), json_record("a", body="second")]
    dumps = make_dumps(
        spark, {"RC_2022-01": january_lines, "RC_2022-02": [json_record("b")]}
    )
    inserted_df = copy_month(dumps, "2022-01", warehouse, str(tmp_path / "first"))
    assert row_counts(inserted_df, "id", "text") == {("a", "first"): 1}
    assert copy_month(dumps, "2022-01", warehouse, str(tmp_path / "second")).isEmpty()
    assert warehouse.read(COMMENT).count() == 1


def test_bulk_copy_preserves_bom_in_id(spark, tmp_path, warehouse):
    warehouse.replace(COMMENT, make_comments_df(spark, comment("x")))
    dumps = make_dumps(spark, {"RC_2022-01": [json_record("\ufeffx")]})
    for folder in ("first", "second"):
        copy_month(dumps, "2022-01", warehouse, str(tmp_path / folder))
    assert_rows(warehouse.read(COMMENT).select("id"), ["x", "\ufeffx"])
