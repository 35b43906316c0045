"""Tokenize text and normalize the tokens into lexemes for search.

Tokens are runs of letters and numbers in the lowercased text. Lexemes are the stems of the tokens
that aren't stop words. Each task stems a distinct token once, so no vocabulary is shuffled and
the per-token work in Python scales with vocabulary size rather than text size.
"""

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from forumlake.functions.stemmer import stem

WORD_PATTERN = r"[\p{L}\p{N}]+"

_WORD_CACHE_SIZE = 1 << 18
# Byte translation table: lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_FOLD_ASCII = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order. Null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def lexemes(
    text: Column, stop_words: Collection[str], *, stemmed: bool = True
) -> Column:
    """Return the text's distinct lexemes in byte order. Set `stemmed=False` to skip stemming."""

    @F.arrow_udf(ArrayType(StringType()))
    def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyzer = Analyzer(stop_words, stemmed)
        for texts in batches:
            row_indices, codes, vocabulary = analyzer.occurrences(texts)
            yield collect_sets_by_group(row_indices, len(texts), codes, vocabulary)

    # Mark as nondeterministic so the optimizer doesn't copy the UDF into filters and run it twice.
    return analyze.asNondeterministic()(Analyzer.prepare(text))


class Analyzer:
    """Extracts lexemes from batches of text within a Spark task."""

    def __init__(self, stop_words: Collection[str], stemmed: bool = True) -> None:
        ignored_words = {"", *stop_words}

        @lru_cache(_WORD_CACHE_SIZE)
        def normalize_word(word: str) -> str | None:
            if word in ignored_words:
                return None
            return stem(word) if stemmed else word

        self._lexeme_of = normalize_word

    @staticmethod
    def prepare(text: Column) -> Column:
        """Lowercase and tokenize non-ASCII text in Spark, which applies Unicode rules.

        ASCII text is left unchanged because Arrow tokenizes it several times faster than a regex.
        """
        is_ascii = F.octet_length(text) == F.length(text)
        return F.when(is_ascii, text).otherwise(F.array_join(words(text), " "))

    def occurrences(
        self, prepared_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each occurrence's row index and lexeme code, plus the sorted vocabulary."""
        token_lists = _split_on_ascii_delimiters(prepared_texts)
        tokens = token_lists.flatten().dictionary_encode()
        distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
        token_lexemes = pa.array(
            list(map(self._lexeme_of, distinct_tokens)), pa.string()
        )

        vocabulary = token_lexemes.drop_null().unique().sort()
        codes = (
            pc.index_in(token_lexemes, vocabulary)
            .fill_null(-1)
            .take(tokens.indices)
            .to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        return row_indices[codes >= 0], codes[codes >= 0], vocabulary


def collect_sets_by_group(
    group_indices: np.ndarray,
    n_groups: int,
    value_indices: np.ndarray,
    values: pa.Array,
) -> pa.ListArray:
    """Collect each group's distinct values from (group, value) index pairs, in `values` order."""
    pairs = np.sort(group_indices.astype(np.int64) << 32 | value_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(pairs & 0xFFFFFFFF)
    )


def _split_on_ascii_delimiters(texts: pa.Array) -> pa.ListArray:
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_FOLD_ASCII))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalized], 0, texts.offset
        )
    )
