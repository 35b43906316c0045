"""Tests that BPE token IDs match tiktoken and decode back to the original text."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from forumlake.llm.bpe import Tokenizer
from forumlake.llm.jobs import load_default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from tests.support import make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(
    spark, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    docs_df = with_extra_columns(make_docs_df(spark, texts), "token_ids").coalesce(2)
    rows = docs_df.select("text", tokenizer.round_trip("text").alias("coded")).collect()
    reference_encoding = to_tiktoken_encoding(tokenizer)
    assert len(rows) == len(texts)
    for text, result in rows:
        assert result.token_ids == reference_encoding.encode_ordinary(text or ""), repr(
            text
        )[:80]
        assert result.decoded == (text or "").encode()


def test_matches_tiktoken_on_edge_case_long_and_duplicate_texts(spark):
    rng = random.Random(0)
    alphabet = "ab eé'stlvd\n\t\r\x1c\x1f\u0085\u00a0\u2003\u200b09²Ⅷ٣.!語😀\u0301\x00"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>, they'LL say",
        random_text(1, 150_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(500)]
    texts += ["a" * length for length in (2, 3, 255, 256, 257, 20_000)]
    texts += [" " * 3000 + "x", "語" * 500, random_text(2, 2000).replace(" ", "")]
    assert_matches_tiktoken(spark, load_default_tokenizer(), texts)


def test_ties_merge_leftmost_pair_and_vocabulary_words_skip_merging(spark):
    merged_tokens = [b"aa", b"bc", b"ab", b"aab", b"aaaa", b"xyz", b"cab"]
    tokenizer = Tokenizer(
        BYTE_RANKS | {token: 256 + n for n, token in enumerate(merged_tokens)}
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabc", k=rng.choice([3, 9, 40, 300]))) for _ in range(100)
    ]
    assert_matches_tiktoken(spark, tokenizer, ["aaa", "abc", "xyz", "xyzz", *texts])


def test_encoding_and_decoding_work_as_separate_steps(spark):
    tokenizer = Tokenizer(BYTE_RANKS | {b"ab": 256})
    ids_df = (
        make_docs_df(spark, ["abc", None])
        .coalesce(1)
        .select(tokenizer.encode("text").alias("ids"))
    )
    rows = ids_df.select("ids", tokenizer.decode("ids")).collect()
    assert [tuple(row) for row in rows] == [([256, 99], b"abc"), ([], b"")]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        spark, [(None,), ([],), ([97, None, 999, 255],)], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(Tokenizer(BYTE_RANKS).decode(F.col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"", b"", b"a\xff"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_and_null_input(spark, texts):
    assert_matches_tiktoken(spark, Tokenizer(BYTE_RANKS), texts)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})
