"""Byte-level BPE encoding and decoding using an in-memory DuckDB database in each task.

Text is pre-tokenized into words with a regex. Each distinct word in a batch is exploded into one
row per byte. A recursive query joins adjacent tokens to the merge table and merges each word's
leftmost lowest-ranked pair until no mergeable pairs remain. Decoding is an ordered aggregation.
No shuffle is required, and the token ids match tiktoken's `encode_ordinary`.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.llm.hashing import positions_within_runs, slices

# Pre-tokenization pattern used to train GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCABULARY_BYTES = 32 << 20
_BATCH_BYTES = 32 << 20
_QUERY_BYTES = 512 << 10
_MAX_QUERY_WORD_LENGTH = 256

# `priority` orders pairs by rank, then position. Each merge drops the pair's left row, writes the
# merged token to its right row, and updates `next_token` on the preceding row.
_MERGE_QUERY = f"""
WITH RECURSIVE tokens(word, position, token, next_token, finished) AS (
    SELECT word, position, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT * {_MAX_QUERY_WORD_LENGTH} + position) AS priority
            FROM tokens JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        ), pairs AS (
            SELECT word, (priority // {_MAX_QUERY_WORD_LENGTH})::INTEGER AS merged,
                   (priority % {_MAX_QUERY_WORD_LENGTH})::INTEGER AS place
            FROM best
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE next_token END,
               place IS NULL
        FROM tokens LEFT JOIN pairs USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, position
"""

_DECODE_QUERY = """
SELECT text_no, unhex(string_agg(hex_bytes, '' ORDER BY position)) AS decoded
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text_no
"""


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank.

    Null texts and null id arrays are treated as empty. Special tokens are encoded as ordinary text.
    There is no limit on text or word length. Rows are processed independently, so duplicate rows
    get identical ids, other columns are ignored, and empty input produces empty output.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for each byte")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        The file size is capped because the vocabulary is shipped to every task.
        """
        if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"A vocabulary file can hold at most {_MAX_VOCABULARY_BYTES} bytes"
            )
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _Codec(self) as codec:
                for texts in batches:
                    yield from codec.encode(texts)

        return encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _Codec(self) as codec:
                for ids in batches:
                    for chunk in slices(ids, _QUERY_BYTES, ids.value_lengths()):
                        yield codec.decode(chunk)

        return decode(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode text, returning a struct of `token_ids` and `decoded` bytes."""

        @F.arrow_udf("token_ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _Codec(self) as codec:
                for texts in batches:
                    for ids in codec.encode(texts):
                        arrays = [ids, codec.decode(ids)]
                        yield pa.StructArray.from_arrays(
                            arrays, ["token_ids", "decoded"]
                        )

        return round_trip(text)


class _Codec:
    """A per-task encoder and decoder backed by DuckDB vocabulary and merge tables."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        ranks = self._ranks = tokenizer.ranks
        self._split = regex.compile(tokenizer.pattern).findall
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._entries = pa.record_batch(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("entries", pa.table(self._entries))
        self._database.execute("""
            CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex_bytes FROM entries;
            CREATE TABLE merges AS
            SELECT head.token AS left_token, tail.token AS right_token, whole.token AS rank
            FROM (SELECT *, unnest(range(2, length(hex_bytes), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary head ON head.hex_bytes = whole.hex_bytes[:cut]
            JOIN vocabulary tail ON tail.hex_bytes = whole.hex_bytes[cut + 1:];
        """)

    def __enter__(self) -> _Codec:
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids for the texts in small chunks."""
        for batch in slices(texts, _BATCH_BYTES):
            words, index_chunks = self._number_words(batch)
            tokens = [
                self._encode_words(chunk) for chunk in slices(words, _QUERY_BYTES)
            ]
            tokens = pa.chunked_array(tokens, pa.list_(pa.int32())).combine_chunks()
            for word_indices in index_chunks:
                word_tokens = tokens.take(word_indices.values)
                text_offsets = word_tokens.offsets.take(word_indices.offsets)
                yield pa.ListArray.from_arrays(text_offsets, word_tokens.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        text_indices = np.arange(len(ids), dtype=np.int32)
        columns = {
            "text_no": text_indices.repeat(lengths),
            "position": np.arange(lengths.sum(), dtype=np.int32),
            "token": ids.flatten(),
        }
        result = self._query(_DECODE_QUERY, "text_tokens", columns)
        decoded = result["decoded"].take(pc.index_in(text_indices, result["text_no"]))
        return decoded.fill_null(b"").combine_chunks()

    def _number_words(self, texts: pa.Array) -> tuple[pa.Array, list[pa.ListArray]]:
        """Dictionary-encode texts, returning distinct words and chunks of per-text word indices."""
        word_to_index: dict[str, int] = defaultdict(count().__next__)
        index_chunks = []
        for chunk in slices(texts, _QUERY_BYTES):
            word_indices = [
                np.fromiter(
                    map(word_to_index.__getitem__, self._split(text or "")), np.int32
                )
                for text in chunk.to_pylist()
            ]
            index_chunks.append(pa.array(word_indices, pa.list_(pa.int32())))
        return (
            pa.array(list(word_to_index), pa.string()).cast(pa.binary()),
            index_chunks,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. An in-vocabulary word is one token, even if no merges would produce it."""
        vocab_ids = self._entries["token"].take(
            pc.index_in(words, self._entries["bytes"])
        )
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(words).to_numpy() > _MAX_QUERY_WORD_LENGTH
        results = [
            (np.flatnonzero(in_vocab), vocab_ids.drop_null().to_numpy()),
            self._merge(words, np.flatnonzero(~in_vocab & ~is_long)),
        ]
        for word_index in np.flatnonzero(~in_vocab & is_long):
            tokens = _merge_long_word(words[word_index].as_py(), self._ranks)
            results.append(
                (np.full(len(tokens), word_index), np.array(tokens, np.int32))
            )

        word_indices, tokens = map(np.concatenate, zip(*results, strict=True))
        order = np.argsort(word_indices, kind="stable")
        offsets = word_indices[order].searchsorted(np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens[order])

    def _merge(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = words.take(word_indices)
        lengths = pc.binary_length(words).to_numpy()
        tokens = self._byte_tokens[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        positions = positions_within_runs(lengths).astype(np.int32)
        columns = {
            "word": word_indices.astype(np.int32).repeat(lengths),
            "position": positions,
            "token": tokens,
            "next_token": pa.array(
                np.roll(tokens, -1), mask=np.roll(positions, -1) == 0
            ),
        }
        merged = self._query(_MERGE_QUERY, "word_bytes", columns)
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _query(self, query: str, table_name: str, columns: dict) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(query).to_arrow_table()


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges with a heap, since `_MERGE_QUERY` would rescan the word for every merge."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(middle := end_by_start.get(start)) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
