"""Tests for decoding dump lines. The malformed lines are synthetic test data."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlake.ingest.audit import profile_json_keys
from forumlake.sources import records
from forumlake.sources.dumps import Dumps
from forumlake.sources.json_lines import with_parsed_json
from forumlake.sources.records import COMMENTS, SUBMISSIONS
from tests.support import assert_rows, row_counts, make_dumps, get_executed_plan

COMMENT_LINES = {
    "accepted": [
        '{"id":"a"}',
        ' { "id" : "a" } \r',
        '{"id":7,"body":{"a":1},"score":null,"created_utc":""}',
        '{"id":"a","Score":"x","over_18":5,"extra":{"score":"x","k":1,"k":2}}',
        '{"id":"a","score":-9223372036854775808,"created_utc":"1.5e9"}',
        '{"id":"a","_corrupt":"x","_complete":false}',
    ],
    "blank": ["", " \t\r\n"],
    "malformed": [
        "null",
        "12",
        '"id"',
        "[]",
        '[{"id":"a"}]',
        "\u00a0",
        "{'id':'a'}",
        '{"id":"a"',
        '{"id":"a","x":[1',
        '{"id":"a",}',
        '{"id":"a"} and more',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}]}',
        '{"id":"a"}],"_complete":true}',
        '{"id":"a"}],"_complete":true} and more',
        '{"id":"a"}],"x":[1',
        '{"id":"a"},"more":null',
        '{"id":"a"}},"x":{"y":1',
        '{"id":"a"}}}',
        '{"id":"a\tb"}',
        '{"id":"a","x":NaN}',
        '{"id":"a","score":"7"}',
        '{"id":"a","score":""}',
        '{"id":"a","score":2.5}',
        '{"id":"a","score":[1]}',
        '{"id":"a","score":9223372036854775808}',
        '{"score":true,"created_utc":"soon"}',
    ],
    "empty_id": [
        "{}",
        '{"id":null}',
        '{"id":"\\u0000"}',
        '{"ID":"a","created_utc":"soon"}',
    ],
    "bad_epoch": [
        '{"id":"a","created_utc":"soon"}',
        '{"id":"a","created_utc":true}',
        '{"id":"a","created_utc":[1]}',
        '{"id":"a","created_utc":1e19}',
        '{"id":"a","created_utc":{"a":1,"a":2}}',
    ],
}
SUBMISSION_LINES = {
    "accepted": ['{"id":"a","upvote_ratio":1,"over_18":null,"body":5}'],
    "malformed": [
        '{"id":"a","over_18":1}',
        '{"id":"a","pinned":"true"}',
        '{"id":"a","upvote_ratio":"0.5"}',
        '{"id":"a","upvote_ratio":"NaN"}',
        '{"id":"a","subreddit_subscribers":1.5}',
    ],
    "bad_epoch": ['{"id":"a","created_utc":1,"author_created_utc":"n/a"}'],
}


def assert_outcomes(spark, kind, lines_by_outcome) -> None:
    expected = [
        (line, outcome) for outcome, lines in lines_by_outcome.items() for line in lines
    ]
    dumps = make_dumps(spark, {f"{kind.prefix}2022-01": [line for line, _ in expected]})
    assert_rows(records.classify_lines(dumps, kind).select("line", "outcome"), expected)


def test_comment_lines_are_classified_by_first_failed_check(spark):
    assert_outcomes(spark, COMMENTS, COMMENT_LINES)


def test_submission_lines_are_validated_against_submission_schema(spark):
    assert_outcomes(spark, SUBMISSIONS, SUBMISSION_LINES)


def test_accepted_lines_are_cleaned(spark):
    lines = [
        '{"id":"c\\u00001","body":"a\\u0000\\n","link_id":"t3\\u0000_s1","parent_id":123,'
        '"subreddit":"pets ","author":true,"score":-4,"created_utc":1700000000.99999999999}',
        '{"id":"c2","body":null,"parent_id":null,"extra":{"author":"nested"}}',
    ]
    cleaned_df = records.read_records(
        make_dumps(spark, {"RC_2022-01": lines}), COMMENTS
    )
    assert_rows(
        cleaned_df.drop("file_name", "line_no"),
        [
            ("c1", "a\n", "s1", "123", "pets ", "true", -4, 1_700_000_000),
            ("c2", *[""] * 5, 0, 0),
        ],
    )


def test_numbers_in_string_fields_preserve_original_format(spark):
    literals = [
        "1.10",
        "1.1",
        "12345678.0",
        "1e7",
        "-0",
        "0",
        "1E+999",
        '[1.50,{"2.0\\"":-2e0}]',
    ]
    lines = [
        f'{{"body":"3.0\\\\","id":{value},"parent_id": {value}}}' for value in literals
    ]
    cleaned_df = records.read_records(
        make_dumps(spark, {"RC_2022-01": lines}), COMMENTS
    )
    expected = [(value, value, "3.0\\") for value in literals]
    assert_rows(cleaned_df.select("id", "parent_id", "text"), expected)


def test_fractional_timestamps_are_not_rounded_up(spark):
    times = [
        "1.6725312009999999999e9",
        f"1.672531200{'9' * 40}e9",
        f"1672531200.{'9' * 40}",
    ]
    lines = [
        f'{{"id":"a","created_utc":{t}}}' for time in times for t in (time, f'"{time}"')
    ]
    cleaned_df = records.read_records(
        make_dumps(spark, {"RS_2022-01": lines}), SUBMISSIONS
    )
    assert_rows(cleaned_df.select("created_utc"), [1_672_531_200] * 6)


def test_timestamps_preserve_integer_precision_and_raw_format(spark):
    times = ["9007199254740123.5", "1.50e3"]
    dumps = make_dumps(
        spark, {"RC_2022-01": [f'{{"id":"a","created_utc":{t}}}' for t in times]}
    )
    assert_rows(records.decode(dumps, COMMENTS).select("created_utc"), times)
    assert_rows(
        records.classify_lines(dumps, COMMENTS).select("created_utc"),
        [9007199254740123, 1500],
    )


def test_type_mismatch_in_unselected_column_rejects_record(spark):
    dumps = make_dumps(spark, {"RC_2022-01": ['{"id":"a"}', '{"id":"b","score":"7"}']})
    assert list(row_counts(records.read_records(dumps, COMMENTS), "id")) == ["a"]


def test_text_over_default_parser_limit_loads_in_full(spark):
    line = F.concat(
        F.lit('{"id":"a","body":"'), F.repeat(F.col("id"), 21_000_000), F.lit('"}')
    )
    lines = spark.range(1).select(F.lit("RC_2022-01"), "id", line)
    dumps = Dumps.from_lines(lines.toDF("file_name", "line_no", "line"))
    assert_rows(
        records.read_records(dumps, COMMENTS).select(F.length("text")), [21_000_000]
    )


def test_line_is_parsed_once_in_jvm_unless_a_number_was_reformatted(spark):
    typical_line = '{"id":"0a1","author":"[deleted]","created_utc":17.5,"upvote_ratio":0.50,"x":1.0}'
    dumps = make_dumps(spark, {"RS_2022-01": [typical_line, '{"id":1.10}']})
    plan = get_executed_plan(
        records.read_records(dumps, SUBMISSIONS).where("score > 1")
    )
    reparse, initial_parse = [node for node in plan.splitlines() if "from_json" in node]
    assert initial_parse.count("from_json") == 1
    assert (
        reparse.count("from_json")
        == reparse.partition(" THEN ")[2].count("from_json")
        == 2
    )
    assert "Python" not in plan

    parsed_df = with_parsed_json(
        dumps.lines(), "record", F.col("line"), SUBMISSIONS.json_schema
    )
    assert_rows(
        parsed_df.where(SUBMISSIONS.may_clean_wrongly).select("line"), ['{"id":1.10}']
    )


def test_key_profile_reports_json_types_and_counts_duplicate_keys_once(spark):
    lines = [
        '{"a":"7","b":7,"c":"true","d":false,"e":null,"f":["s"],"g":{"a":1,"a":2},"":""}',
        '{"a":1,"q\\"\\\\":"\\\\","a":"{","b":-1e3}',
        '{"a":"' + '\\"x' * 20_000 + '"}',
        '{"a":1} 2',
        '{"a":"open',
        "[1]",
        "{}",
    ]
    profile_df = profile_json_keys(
        make_dumps(spark, {"RC_2022-01": lines, "notes": ['{"z":1}']})
    )
    assert_rows(
        profile_df.drop("file_name"),
        [
            ("a", "string", 3),
            ("b", "number", 2),
            ("c", "string", 1),
            ("d", "boolean", 1),
            ("e", "null", 1),
            ("f", "array", 1),
            ("g", "object", 1),
            ("", "string", 1),
            ('q"\\', "string", 1),
        ],
    )
