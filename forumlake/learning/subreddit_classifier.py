"""Classify comments into a small set of subreddits using only their text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.counts import get_most_frequent
from forumlake.functions.posts import has_subreddit
from forumlake.functions.text import words
from forumlake.operators.frames import merge_group_id, repartition_if_small

_NUM_HASH_FEATURES = 1 << 16


def get_top_subreddits(comments: DataFrame, k: int) -> list[str]:
    """Return the names of the `k` subreddits with the most comments."""
    top_subreddits = get_most_frequent(comments.where(has_subreddit()), "subreddit", k)
    return [row.subreddit for row in top_subreddits.collect()]


def train(comments: DataFrame, classes: Sequence[str]) -> PipelineModel:
    """Fit complement naive Bayes, which is robust to class imbalance, on binary word features.

    Training takes one pass and doesn't shuffle the text, and feature hashing fixes the model size.
    The model depends only on per-class word totals, so it is fitted on pre-aggregated partial sums.
    """
    label = F.array_position(F.lit(list(classes)), F.col("subreddit")) - 1
    examples = _with_words(comments.where(F.col("subreddit").isin(*classes)))
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    partial_sums = (
        hasher.transform(examples)
        .select(
            label.alias("label"), merge_group_id(comments).alias("group"), "features"
        )
        .groupBy("label", "group")
        .agg(Summarizer.sum(F.col("features")).alias("features"))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(classes)
    )
    return PipelineModel(
        [hasher, NaiveBayes(modelType="complement").fit(partial_sums), label_decoder]
    )


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add a `predicted` column. Comments with no words are assigned the first class."""
    return model.transform(_with_words(comments)).select(*comments.columns, "predicted")


def _with_words(comments: DataFrame) -> DataFrame:
    return repartition_if_small(comments, "id").withColumn(
        "words", words(F.col("text"))
    )
