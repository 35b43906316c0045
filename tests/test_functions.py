from __future__ import annotations

from datetime import date

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlake.functions import cleaning, times
from forumlake.functions.stemmer import stem
from forumlake.functions.text import lexemes, words
from tests import support

ALPHABET = "aeyisdgnTΣİß1\u0663_'- \t\0\x1f\x85é\u0301猫🙂"
STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this bus:bus
    agreed:agre feed:feed hoping:hope hopping:hop falling:fall fizzed:fizz luxuriated:luxuri
    sing:sing bed:bed shed:shed troubled:troubl sized:size filing:file failing:fail used:use
    cry:cri by:by say:say happy:happi saying:say yelled:yell enjoying:enjoy toys:toy
    relational:relat conditional:condit rational:ration valency:valenc digitizer:digit
    radically:radic differently:differ analogously:analog operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope formality:formal sensitivity:sensit sensibility:sensibl
    triplicate:triplic formative:format formalize:formal electricity:electr goodness:good
    revival:reviv allowance:allow inference:infer airliner:airlin adjustable:adjust
    defensible:defens irritant:irrit replacement:replac dependent:depend adoption:adopt
    activate:activ effective:effect probate:probat rate:rate cease:ceas controlling:control
    roll:roll generously:generous generate:generat communism:communism arsenal:arsenal
    consolingly:consol conspiracy:conspiraci knackeries:knackeri knightly:knight knives:knive
    skis:ski skies:sky dying:die only:onli news:news atlas:atlas innings:inning proceeds:proceed
    geology:geolog opinion:opinion cafés:café привет:привет 1990s:1990s
"""


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = support.make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    results = evaluate(spark, column_fn, expected, data_type)
    assert dict(zip(expected, results, strict=True)) == expected


def test_strip_nul_removes_only_nul_characters(spark):
    assert_maps(
        spark,
        cleaning.strip_nul,
        {"a\0b\n\0": "ab\n", "\0": "", "é\1": "é\1", None: None},
    )


def test_flatten_text_returns_single_unquoted_line(spark):
    expected = {
        "a\r\nb": "a  b",
        'a\tb\\c"d\0': "a b cd",
        " \u2028\x85' ": " \u2028\x85' ",
    }
    assert_maps(spark, cleaning.flatten_text, expected)


def test_strip_type_prefix_returns_second_segment(spark):
    expected = {
        "t3_abc": "abc",
        "abc": "abc",
        "a_b_c": "b",
        "t3_": "",
        "_x": "x",
        "a__b": "",
    }
    assert_maps(spark, cleaning.strip_type_prefix, expected | {"": "", None: None})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coerce_epoch_truncates_numbers_and_returns_null_for_invalid_input(spark, ansi):
    expected = {
        None: 0,
        "": 0,
        "1700000000": 1_700_000_000,
        "1700000000.99999999999999999999999": 1_700_000_000,
        "-1.9": -1,
        "-0.5": 0,
        "1.5e9": 1_500_000_000,
        "-1.99E1": -19,
        "1e-999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    out_of_range = ["9223372036854775808", "9.3e18", "1e999999999"]
    invalid = [*out_of_range, "soon", "NaN", " 1", "1\n", "1d", "\u0661"]
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, cleaning.coerce_epoch, expected | dict.fromkeys(invalid))


def test_days_and_months_use_utc(spark):
    year_end = support.NEW_YEAR - 1
    new_year = support.NEW_YEAR
    days = {
        year_end: date(2021, 12, 31),
        new_year: date(2022, 1, 1),
        -1: date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_day, days, "long")
    months = {year_end: "2021-12", new_year: "2022-01", -1: "1969-12", None: None}
    assert_maps(
        spark,
        lambda epoch: times.month_label(times.month_number(epoch)),
        months,
        "long",
    )


def test_stemmer_matches_known_stems():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: stem(word) for word in expected} == expected


def test_lexemes_are_distinct_sorted_stems_without_stop_words(spark):
    expected = {
        "Cats were running": ["cat", "run"],
        "RUNS, running; the CAT's": ["cat", "run"],
        "GARDEN-gate snake_case 42": ["42", "case", "garden", "gate", "snake"],
        "CAFÉ cafe\u0301 🌱 ｚ 𝐚": ["cafe", "café", "ｚ", "𝐚"],
        "others": ["other"],
        "x" * 50_000 + " ends": ["end", "x" * 50_000],
        "the other": [],
        "": [],
        None: [],
    }
    assert_maps(
        spark, lambda text: lexemes(text, ["the", "were", "s", "other"]), expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET), min_size=30, max_size=60))
def test_words_and_lexemes_match_reference_regex(spark, texts):
    expected = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    assert evaluate(spark, words, texts) == expected
    stems = [sorted(set(map(stem, tokens))) for tokens in expected]
    assert evaluate(spark, lambda text: lexemes(text, []), texts) == stems
