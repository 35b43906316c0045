"""Filter documents by quality, using heuristic rules and a trusted-versus-raw likelihood ratio.

The score is the importance weight of Xie et al. (NeurIPS 2023): the log-likelihood ratio of a
document's hashed unigrams and bigrams under two multinomials, here normalized by the n-gram count.
Only bucket counts are shuffled, and scoring is a plain projection.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    stash_input_columns,
    with_columns_evaluated_once,
    has_words,
    extract_matches,
    restore_input_columns,
    split_words,
    text_or_empty,
)
from forumlake.storage.scratch import materialize_measured

# Tokenize punctuation runs separately, so decorative symbols score regardless of adjacent words.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_END_TOKEN = ""
_WINDOW_WORDS = 3
_MAX_BUCKET_BITS = 18
# Log ratios are stored as fixed-point integers, so per-document sums have no rounding error.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw probability for each of 2^n hash buckets."""

    units: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        bucket_bits: int = 15,
        smoothing: float = 20.0,
    ) -> LikelihoodRatio:
        """Fit the log ratios from n-gram counts over the `text` column of both tables.

        Additive smoothing adds `smoothing` to each bucket of the smaller corpus, and a proportional
        pseudocount to the larger one. A sparse bucket, such as one filled by a few duplicates of
        one text, therefore has a log ratio near 0. If either table has no tokens, all ratios are 0.
        """
        if not 0 < bucket_bits <= _MAX_BUCKET_BITS or smoothing <= 0:
            raise ValueError(
                f"Use 1 to {_MAX_BUCKET_BITS} bits and a positive smoothing"
            )
        joined_counts = _count_by_bucket(trusted, bucket_bits, "trusted").join(
            _count_by_bucket(raw, bucket_bits, "raw"), "bucket", "full"
        )
        counts, totals = materialize_measured(
            joined_counts.fillna(0), trusted=F.sum("trusted"), raw=F.sum("raw")
        )
        if not totals["trusted"] or not totals["raw"]:
            return cls((0,))
        scale = totals["trusted"] / totals["raw"]
        prior = smoothing * max(scale, 1.0)
        log_ratio = F.log((F.col("trusted") + prior) / (F.col("raw") * scale + prior))
        units_by_bucket = dict(
            counts.select(
                "bucket", F.round(log_ratio * _UNITS_PER_NAT).cast("int")
            ).collect()
        )
        return cls(
            tuple(units_by_bucket.get(bucket, 0) for bucket in range(1 << bucket_bits))
        )

    def mean_over(self, tokens: Column) -> Column:
        """Return the mean log ratio per n-gram in nats, or 0 if there are no tokens."""
        if not any(self.units):
            return F.lit(0.0)
        lookup_table = F.from_json(F.lit(json.dumps(self.units)), "array<long>")

        def score_ngrams(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                token, next_token, len(self.units).bit_length() - 1
            )
            return lookup_table[unigram] + lookup_table[bigram]

        ratios = F.zip_with(
            tokens, _array_tail(F.array_append(tokens, _END_TOKEN)), score_ngrams
        )
        total = F.aggregate(ratios, F.lit(0).cast("long"), _add)
        return total / (2.0 * _UNITS_PER_NAT) / F.greatest(F.size(tokens), F.lit(1))


def judge_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_log_ratio: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a three-word window that occurs more than once.
    - `base_failed`: there are under `min_words` words, or over `max_repeat_percent` of them repeat.
    - `log_ratio`: mean log-likelihood ratio per n-gram. Typical text is near 0, and junk far below.
    - `kept`: the base rules pass and `log_ratio` is at least `min_log_ratio`.

    Results depend only on the text, so duplicates get the same result. Null text is treated as
    empty: all its metrics are 0, and it fails the base rules. Text is never truncated, other
    columns pass through regardless of name, and empty input produces empty output.
    """
    text, words = F.col("text"), F.col("words")
    df = stash_input_columns(docs, text=text_or_empty())
    df = with_columns_evaluated_once(
        df, words=split_words(text), tokens=extract_matches(text, _TOKEN_PATTERN)
    )
    df = with_columns_evaluated_once(
        df,
        log_ratio=model.mean_over(F.col("tokens")),
        lines=F.filter(F.split(text, "\n"), has_words),
        pairs=_hash_adjacent_pairs(words),
    )
    # Combine overlapping bigram hashes into trigram hashes.
    df = with_columns_evaluated_once(df, windows=_hash_adjacent_pairs(F.col("pairs")))
    df = with_columns_evaluated_once(
        df,
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.concat_ws("", words)).cast("long"),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        sorted_windows=_sort_if_has_duplicates(F.col("windows")),
    )
    df = with_columns_evaluated_once(
        df, n_repeat_words=_count_repeated_words(F.col("sorted_windows"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        F.col("n_repeat_words") * 100 > n_words * max_repeat_percent
    )
    return restore_input_columns(
        df,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & (F.col("log_ratio") >= min_log_ratio),
        log_ratio=F.col("log_ratio"),
    )


def _add(total: Column, value: Column) -> Column:
    return total + value


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _combine_adjacent(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each adjacent pair. This is far cheaper than indexing inside a lambda."""
    all_but_last = F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.zip_with(all_but_last, _array_tail(items), combine)


def _ngram_buckets(token: Column, next_token: Column, bucket_bits: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram starting at `token`."""
    ngrams = [token], [token, next_token]
    return [F.shiftrightunsigned(F.hash(*ngram), 32 - bucket_bits) for ngram in ngrams]


def _count_by_bucket(docs: DataFrame, bucket_bits: int, count_col: str) -> DataFrame:
    tokenized = with_columns_evaluated_once(
        docs.select("text"), tokens=extract_matches("text", _TOKEN_PATTERN)
    )
    exploded = tokenized.select(
        "tokens", F.posexplode("tokens").alias("place", "token")
    )
    next_token = F.coalesce(F.get("tokens", F.col("place") + 1), F.lit(_END_TOKEN))
    buckets = F.explode(
        F.array(*_ngram_buckets(F.col("token"), next_token, bucket_bits))
    )
    return (
        exploded.select(buckets.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias(count_col))
    )


def _hash_adjacent_pairs(items: Column) -> Column:
    return _combine_adjacent(items, lambda left, right: F.xxhash64(left, right))


def _sort_if_has_duplicates(windows: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(windows))
    indexed_windows = F.arrays_zip(windows.alias("hash"), starts.alias("start"))
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(indexed_windows),
    )


def _count_repeated_words(sorted_windows: Column) -> Column:
    """Count the word positions covered by duplicate windows, given windows sorted by hash."""

    def duplicate_positions(left: Column, right: Column) -> Column:
        positions = (
            window["start"] + offset
            for window in (left, right)
            for offset in range(_WINDOW_WORDS)
        )
        return F.when(left["hash"] == right["hash"], F.array(*positions))

    positions = F.flatten(
        F.array_compact(_combine_adjacent(sorted_windows, duplicate_positions))
    )
    return F.zeroifnull(F.array_size(F.array_distinct(positions))).cast("long")
