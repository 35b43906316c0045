"""Fit a topic model to comments by expectation-maximisation.

The model is latent Dirichlet allocation, with point estimates (Asuncion et al., UAI 2009). Every
word is hashed into a fixed number of buckets, and every pass reads every document, so neither the
model size nor the algorithm depends on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.times import known_time, month_label, month_number
from forumlake.learning.vectors import (
    WORD_BUCKETS,
    build_hashed_bags,
    word_bucket,
    count_words_by_group,
)
from forumlake.operators.frames import estimate_partitions
from forumlake.operators.ranking import top_per_group
from forumlake.storage.scratch import materialize

_NUM_TOP_WORDS = 10
_TRAINING_PASSES = 12
_MIXTURE_STEPS = 6
# Initial topics differ by only about 10%, so the corpus separates them, not the random start.
_INIT_CONCENTRATION = 100.0
_DOCUMENT_BATCH_SIZE = 512
# Dirichlet pseudocounts added to the document-topic and topic-bucket counts, respectively.
_TOPIC_PRIOR = 0.05
_BUCKET_PRIOR = 1e-4


def compute_topic_shares(
    comments: DataFrame, stop_words: Collection[str], k: int, seed: int = 0
) -> DataFrame:
    """Return each of `k` topics with its top words and its share of each subreddit and month.

    A single comment is too short to capture word co-occurrence, so a document is all of a thread's
    comments in one subreddit and month. Shares are fractions of the word count, and sum to 1 for
    each subreddit and month with any words. Comments without a timestamp have the month `unknown`.
    """
    with_month = comments.withColumn("month_no", month_number(known_time()))
    doc_key = F.xxhash64(F.to_json(F.struct("subreddit", "month_no", "submission_id")))
    word_counts = count_words_by_group(with_month, doc_key, stop_words)
    doc_metadata = with_month.select(
        doc_key.alias("group"), "subreddit", "month_no"
    ).distinct()
    bags = build_hashed_bags(
        word_counts.repartition(estimate_partitions(word_counts), "group"), F.col("n")
    )
    documents = materialize(bags.join(doc_metadata, "group"))

    topic_counts = np.random.default_rng(seed).gamma(
        _INIT_CONCENTRATION, size=(WORD_BUCKETS, k)
    )
    for _ in range(_TRAINING_PASSES):
        topic_counts = _compute_expected_counts(documents, topic_counts)
    # The top words are safe to broadcast: there is one row for each of the k topics.
    shares = _aggregate_topic_shares(documents, topic_counts).join(
        F.broadcast(_get_top_words(word_counts, topic_counts)), "topic"
    )
    month = F.coalesce(month_label(F.col("month_no")), F.lit("unknown")).alias("month")
    return shares.select("topic", "top_words", "subreddit", month, "share")


def _normalize_topic_counts(topic_counts: np.ndarray) -> np.ndarray:
    """Smooth and normalize each topic's bucket counts into a probability distribution."""
    smoothed = topic_counts + _BUCKET_PRIOR
    return (smoothed / smoothed.sum(axis=0)).astype(np.float32)


def _compute_expected_counts(
    documents: DataFrame, topic_counts: np.ndarray
) -> np.ndarray:
    """Run the E-step: soft-assign word occurrences to topics, and sum by bucket and topic."""
    topic_cols = [f"topic_{n}" for n in range(topic_counts.shape[1])]
    schema = ", ".join(["bucket long", *(f"{name} double" for name in topic_cols)])
    totals = (
        documents.select("indices", "values")
        .mapInArrow(
            partial(
                _accumulate_topic_counts,
                _normalize_topic_counts(topic_counts),
                topic_cols,
            ),
            schema,
        )
        .groupBy("bucket")
        .sum(*topic_cols)
        .toArrow()
    )
    expected_counts = np.zeros_like(topic_counts)
    expected_counts[totals["bucket"].to_numpy()] = np.transpose(totals.columns[1:])
    return expected_counts


def _accumulate_topic_counts(
    topics: np.ndarray, topic_cols: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    topic_counts = np.zeros(topics.T.shape)
    for _, buckets, assignments, _ in _infer_topic_assignments(topics, batches):
        for bucket_counts, weights in zip(
            topic_counts, assignments.astype(np.float64), strict=True
        ):
            np.add.at(bucket_counts, buckets, weights)
    used_buckets = np.flatnonzero(topic_counts.any(axis=0))
    yield pa.record_batch(
        [used_buckets, *topic_counts[:, used_buckets]], ["bucket", *topic_cols]
    )


def _infer_topic_assignments(
    topics: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document batches, bucket indices, and expected topic counts per entry and document."""
    for batch in batches:
        for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            doc_batch = batch.slice(offset, _DOCUMENT_BATCH_SIZE)
            lengths = doc_batch["indices"].value_lengths().to_numpy()
            buckets = doc_batch["indices"].flatten().to_numpy()
            counts = doc_batch["values"].flatten().to_numpy().astype(np.float32)
            likelihoods = topics[buckets].T.copy()
            mixtures = np.ones((topics.shape[1], len(doc_batch)), np.float32)
            for _ in range(_MIXTURE_STEPS):
                assignments = likelihoods * np.repeat(
                    mixtures + _TOPIC_PRIOR, lengths, axis=1
                )
                assignments *= counts / assignments.sum(axis=0)
                mixtures = np.add.reduceat(
                    assignments, np.cumsum(lengths) - lengths, axis=1
                )
            yield doc_batch, buckets, assignments, mixtures


def _aggregate_topic_shares(
    documents: DataFrame, topic_counts: np.ndarray
) -> DataFrame:
    topics = _normalize_topic_counts(topic_counts)

    def infer_mixtures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_batch, _, _, mixtures in _infer_topic_assignments(topics, batches):
            doc_metadata = doc_batch.select(["subreddit", "month_no"])
            yield doc_metadata.append_column("mixture", pa.array(mixtures.T.tolist()))

    totals = (
        documents.mapInArrow(
            infer_mixtures, "subreddit string, month_no int, mixture array<double>"
        )
        .select(
            "subreddit", "month_no", F.posexplode("mixture").alias("topic", "n_words")
        )
        .groupBy("subreddit", "month_no", "topic")
        .agg(F.sum("n_words").alias("n_words"))
    )
    total_words = F.sum("n_words").over(Window.partitionBy("subreddit", "month_no"))
    return totals.withColumn("share", F.col("n_words") / total_words)


def _get_top_words(word_counts: DataFrame, topic_counts: np.ndarray) -> DataFrame:
    """Return each topic's top words: those frequent in it and less frequent in other topics.

    A word's count is split across topics in the same proportions as its hash bucket's count.
    """
    used_buckets = np.flatnonzero(topic_counts.any(axis=1))
    lifts = (
        _normalize_topic_counts(topic_counts)[used_buckets]
        * topic_counts.sum()
        / topic_counts[used_buckets].sum(axis=1, keepdims=True)
    )
    scores = pa.array(list(lifts * np.log(lifts)), pa.list_(pa.float64()))
    # Safe to broadcast: its size is bounded at one row per bucket.
    bucket_scores = word_counts.sparkSession.createDataFrame(
        pa.table({"bucket": used_buckets, "merits": scores})
    )
    scored_words = (
        word_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .join(F.broadcast(bucket_scores), word_bucket() == F.col("bucket"))
        .select("word", "n", F.posexplode("merits").alias("topic", "merit"))
    )
    score_desc_order = [(F.col("n") * F.col("merit")).desc(), F.desc("n"), "word"]
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    top_words = top_per_group(scored_words, "topic", score_desc_order, _NUM_TOP_WORDS)
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
