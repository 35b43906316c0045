"""Cluster subreddits into themes by the words in their comments."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import has_subreddit
from forumlake.learning.vectors import (
    build_hashed_bags,
    to_sparse_vectors,
    count_words_by_group,
)
from forumlake.operators.joins import lookup_join
from forumlake.session import map_concurrently
from forumlake.storage.scratch import materialize_measured

_KMEANS_RUNS = 3


def cluster_subreddits(
    comments: DataFrame,
    stop_words: Collection[str],
    k: int,
    min_comments: int,
    seed: int = 0,
) -> DataFrame:
    """Return `(subreddit, n_comments, cluster)` for subreddits with at least `min_comments`.

    Uses k-means with cosine distance on TF-IDF vectors, so subreddit size doesn't matter. All words
    are included through signed feature hashing, so collisions cancel out on average. A subreddit
    with a zero vector is equidistant from all clusters and is assigned to cluster 0.
    """
    valid_comments = comments.where(has_subreddit())
    subreddits, metrics = materialize_measured(
        valid_comments.groupBy(F.col("subreddit").alias("group"))
        .agg(F.count("*").alias("n_comments"))
        .where(F.col("n_comments") >= min_comments),
        n=F.count("*"),
    )
    word_counts = count_words_by_group(valid_comments, F.col("subreddit"), stop_words)
    word_counts = lookup_join(word_counts, subreddits, "group", "left_semi")
    doc_freqs = word_counts.groupBy("word").agg(F.count("*").alias("n_groups"))
    sign = F.when(F.xxhash64("word") < 0, -1).otherwise(1)
    weight = sign * F.col("n") * F.log(metrics["n"] / F.col("n_groups"))
    clusters = _assign_clusters(
        to_sparse_vectors(
            build_hashed_bags(lookup_join(word_counts, doc_freqs, "word"), weight)
        ),
        k,
        seed,
    )
    return subreddits.join(clusters, "group", "left").select(
        F.col("group").alias("subreddit"),
        "n_comments",
        F.coalesce("cluster", F.lit(0)).alias("cluster"),
    )


def _assign_clusters(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Add `cluster` from the lowest-cost k-means run, as a single run can merge distinct themes."""
    if vectors.isEmpty():
        return vectors.withColumn("cluster", F.lit(0))

    def fit(run_seed: int) -> KMeansModel:
        k_means = KMeans(
            k=k, distanceMeasure="cosine", seed=run_seed, predictionCol="cluster"
        )
        return k_means.fit(vectors)

    models = map_concurrently(
        vectors.sparkSession, fit, range(seed, seed + _KMEANS_RUNS)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
