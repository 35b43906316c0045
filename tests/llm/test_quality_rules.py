"""Test quality metrics against a reference implementation, and likelihood ratio junk filtering."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlake.llm.quality_rules import LikelihoodRatio, judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    split_words,
    with_extra_columns,
)
from tests.support import row_counts, make_df, get_executed_plan

NEUTRAL_MODEL = LikelihoodRatio((0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_on_edge_case_long_and_borderline_texts(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [*EDGE_CASE_TEXTS, "a a", "a a a", "a a a a", "ab c d a bc d"]
    texts += ["x\n\nx\n \n \nx\r\nx", "<#*$%&|>!"]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words + ["again"] * n) for n in (50, 51)]
    texts += [
        f"{random_text(1, 100_000)}\n{random_text(1, 60_000)}",
        random_text(2),
        random_text(2),
    ]
    docs = with_extra_columns(make_docs_df(spark, texts), "words", "tokens", "kept")
    result = judge_quality(docs, NEUTRAL_MODEL)
    expected = [
        (n, *reference_metrics(text), not reference_metrics(text)[-1], "words")
        for n, text in enumerate(texts)
    ]
    assert row_counts(result, "doc_id", *METRIC_COLUMNS, "kept", "words") == Counter(
        expected
    )


def test_log_ratio_matches_hand_computed_values(spark):
    # The trusted corpus is half the size of the raw one, so each n-gram of "a" is expected 1.5
    # times and observed twice, and each n-gram of "b" is expected 0.5 times and never observed.
    raw = make_docs_df(spark, ["a", "a", "a", "b", None])
    model = LikelihoodRatio.fit(make_docs_df(spark, ["a", "a"]), raw, smoothing=1)
    rows_by_id = collect_by_id(
        judge_quality(make_docs_df(spark, ["a", "b", "c", "c b", None]), model)
    )
    expected = [math.log(3 / 2.5), math.log(1 / 1.5), 0, math.log(1 / 1.5) / 2, 0]
    assert [rows_by_id[n].log_ratio for n in range(5)] == pytest.approx(
        expected, abs=1e-4
    )


def test_filters_junk_that_passes_base_rules_and_keeps_unseen_clean_text(spark):
    clean = [random_text(n, 150) for n in range(90)]
    separators = [" | ", "!! ", "*** "] * 3
    junk = [
        random_text(n, 150).replace(" ", separator)
        for n, separator in enumerate(separators, 90)
    ]
    raw = make_docs_df(spark, clean + junk)
    result = judge_quality(
        raw, LikelihoodRatio.fit(make_docs_df(spark, clean[:30]), raw)
    )
    assert not any(row_counts(result, "base_failed"))
    assert row_counts(result.where("kept"), "doc_id") == Counter(range(90))
    plan = get_executed_plan(result.where("kept"))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_falls_back_to_base_rules_when_trusted_or_raw_corpus_is_empty(spark):
    docs = make_docs_df(spark, [random_text(1), "short"])
    empty_df = make_docs_df(spark, [])
    assert (
        LikelihoodRatio.fit(empty_df, docs)
        == LikelihoodRatio.fit(docs, empty_df)
        == NEUTRAL_MODEL
    )
    assert row_counts(judge_quality(docs, NEUTRAL_MODEL), "doc_id", "kept") == {
        (0, True): 1,
        (1, False): 1,
    }
    assert judge_quality(empty_df, NEUTRAL_MODEL).isEmpty()


def test_log_ratio_matches_reference_multinomial_models(spark):
    def extract_ngrams(text: str) -> list[tuple]:
        punctuation = re.escape(string.punctuation)
        tokens = re.findall(rf"[^\s{punctuation}]+|[{punctuation}]+", text)
        return [(token, None) for token in tokens] + list(
            zip(tokens, [*tokens[1:], ""])
        )

    trusted = [random_text(n) for n in range(30)]
    raw = trusted + [random_text(n, 40).replace(" ", "!! ", n) for n in range(60)]
    ngrams_df = make_df(
        spark,
        {ngram for text in raw for ngram in extract_ngrams(text)},
        "a string, b string",
    )
    hashed = ngrams_df.select(
        "a", "b", F.shiftrightunsigned(F.hash("a", "b"), 24)
    ).collect()
    buckets = {(a, b): bucket_id for a, b, bucket_id in hashed}
    trusted_counts, raw_counts = (
        Counter(buckets[g] for t in texts for g in extract_ngrams(t))
        for texts in (trusted, raw)
    )

    def log_ratio(ngram: tuple) -> float:
        frequencies = [
            counts[buckets[ngram]] / counts.total() + 3 / trusted_counts.total()
            for counts in (trusted_counts, raw_counts)
        ]
        return math.log(frequencies[0] / frequencies[1])

    model = LikelihoodRatio.fit(
        make_docs_df(spark, trusted), make_docs_df(spark, raw), 8, 3
    )
    for row in judge_quality(make_docs_df(spark, raw), model).collect():
        expected = sum(map(log_ratio, extract_ngrams(row.text))) / len(
            extract_ngrams(row.text)
        )
        assert row.log_ratio == pytest.approx(expected, abs=1e-4)
