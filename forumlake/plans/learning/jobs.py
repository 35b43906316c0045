"""ML jobs that train on the stored comments. Predictive models are applied to holdout months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.learning import (
    high_score,
    recommender,
    subreddit_classifier,
    themes,
    topics,
)
from forumlake.learning.holdout import split_by_time
from forumlake.plans.defaults import HIGH_SCORE
from forumlake.plans.workspace import create_warehouse
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.scratch import new_path
from forumlake.tables import SUGGESTION

# 2022-10-01 00:00 UTC.
HOLDOUT_FROM_UTC = 1_664_582_400


def predict_comment_subreddit(
    spark: SparkSession, data_dir: str, k: int = 10, model_path: str | None = None
) -> DataFrame:
    """Train and save a text classifier for the top `k` subreddits; classify holdout comments."""
    train_df, holdout_df = split_by_time(
        Snapshot(spark, data_dir).comments, HOLDOUT_FROM_UTC
    )
    classes = subreddit_classifier.get_top_subreddits(train_df, k)
    test_df = holdout_df.where(F.col("subreddit").isin(classes))
    if not classes:
        return test_df.select("id", "subreddit", F.col("subreddit").alias("predicted"))

    model = subreddit_classifier.train(train_df, classes)
    model.save(model_path or new_path(spark, "model"))
    return subreddit_classifier.predict(model, test_df).select(
        "id", "subreddit", "predicted"
    )


def predict_high_score(
    spark: SparkSession,
    data_dir: str,
    threshold: int = HIGH_SCORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a classifier for scores above `threshold`; apply it to holdout comments."""
    data = Snapshot(spark, data_dir)
    examples = high_score.build_examples(
        data.comments.dropna(subset="score"), data.submissions, threshold
    )
    train_df, holdout_df = split_by_time(examples, HOLDOUT_FROM_UTC)
    if train_df.isEmpty():
        return holdout_df.select("id", "is_high", F.lit(0.5).alias("probability"))

    model = high_score.train(train_df)
    model.save(model_path or new_path(spark, "model"))
    return high_score.predict(model, holdout_df)


def recommend_subreddits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend `k` new subreddits per author from the training split; store and return them."""
    data = Snapshot(spark, data_dir)
    train_df, _ = split_by_time(data.comments, HOLDOUT_FROM_UTC)
    return create_warehouse(data).replace(SUGGESTION, recommender.suggest(train_df, k))


def cluster_subreddits(
    spark: SparkSession, data_dir: str, k: int = 12, min_comments: int = 10
) -> DataFrame:
    """Cluster subreddits with at least `min_comments` comments into `k` themes by vocabulary."""
    data = Snapshot(spark, data_dir)
    return themes.cluster_subreddits(data.comments, data.stop_words(), k, min_comments)


def discover_comment_topics(
    spark: SparkSession, data_dir: str, k: int = 16
) -> DataFrame:
    """Fit `k` topics and return their top terms and their shares per subreddit and month."""
    data = Snapshot(spark, data_dir)
    return topics.compute_topic_shares(data.comments, data.stop_words(), k)
