"""Extract search terms from comments and compute term statistics."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.posts import has_subreddit
from forumlake.functions.stemmer import stem
from forumlake.functions.text import Analyzer, lexemes, collect_sets_by_group, words
from forumlake.operators.blocks import iter_blocks
from forumlake.operators.frames import repartition_if_small
from forumlake.operators.ranking import top_per_group
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT_SEARCHABLE

_COMMENTS_PER_BLOCK = 100_000
# Tokenizing a block and building its inverted index takes many times its size in memory.
_BYTES_PER_BLOCK = 4 << 20
_SNOWBALL_STOP_WORD_COUNT = 127


def english_stop_words() -> list[str]:
    """Return the Snowball English stop words, which are a prefix of Spark's default list."""
    return StopWordsRemover.loadDefaultStopWords("english")[:_SNOWBALL_STOP_WORD_COUNT]


def with_lexemes(comments: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `tsv`, a non-null search vector of the text's distinct lexemes in byte order."""
    return repartition_if_small(comments, "id").withColumn(
        "tsv", lexemes(F.col("text"), stop_words)
    )


def store_with_lexemes(
    comments: DataFrame, stop_words: Collection[str], warehouse: Warehouse
) -> DataFrame:
    """Overwrite `comment_searchable` with the comments and their search vectors, and return it."""
    return warehouse.replace(COMMENT_SEARCHABLE, with_lexemes(comments, stop_words))


def build_posting_lists(comments: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one `(lexeme, ids, file_tag)` posting list per lexeme, block and source file.

    Posting lists are several times cheaper to shuffle and sort than one row per comment id.
    """
    prepared = repartition_if_small(comments, "id").withColumn(
        "text", Analyzer.prepare(F.col("text"))
    )
    schema = "lexeme string, ids array<string>, file_tag long"
    return prepared.select("id", "text", "file_tag").mapInArrow(
        partial(_build_posting_batches, stop_words), schema
    )


def _build_posting_batches(
    stop_words: Collection[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    analyzer = Analyzer(stop_words)
    for block in iter_blocks(batches, _COMMENTS_PER_BLOCK, _BYTES_PER_BLOCK):
        for tag in block["file_tag"].unique():
            file_block = block.filter(pc.equal(block["file_tag"], tag))
            row_indices, lexeme_codes, vocabulary = analyzer.occurrences(
                file_block["text"]
            )
            ids = collect_sets_by_group(
                lexeme_codes, len(vocabulary), row_indices, file_block["id"]
            )
            tags = pa.repeat(tag, len(ids))
            yield pa.record_batch({"lexeme": vocabulary, "ids": ids, "file_tag": tags})
        # Arrow's pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def extract_query_lexemes(
    spark: SparkSession, terms: str, stop_words: Collection[str]
) -> list[str]:
    """Return a query's lexemes. Tokenization runs in Spark so that it matches the comments'."""
    (tokens,) = spark.range(0, 1, numPartitions=1).select(words(F.lit(terms))).first()
    return sorted({stem(token) for token in tokens if token not in stop_words})


def scan_for_terms(
    comments: DataFrame, terms: str, stop_words: Collection[str]
) -> DataFrame:
    """Return the comments that contain every lexeme of `terms`, using a full scan.

    A query with no lexemes, such as a single stop word, matches nothing.
    """
    query_lexemes = extract_query_lexemes(comments.sparkSession, terms, stop_words)
    if not query_lexemes:
        return comments.limit(0)
    has_all_lexemes = F.size(F.array_except(F.lit(query_lexemes), "tsv")) == 0
    return with_lexemes(comments, stop_words).where(has_all_lexemes).drop("tsv")


def top_lexemes(comments: DataFrame, stop_words: Collection[str], k: int) -> DataFrame:
    """Return the top `k` lexemes per subreddit, by the number of comments that contain them."""
    counts = (
        with_lexemes(comments.where(has_subreddit()), stop_words)
        .select("subreddit", F.explode("tsv").alias("lexeme"))
        .groupBy("subreddit", "lexeme")
        .agg(F.count("*").alias("n_comments"))
    )
    top_k = top_per_group(counts, "subreddit", [F.desc("n_comments"), "lexeme"], k)
    return top_k.select("subreddit", "position", "lexeme", "n_comments")
