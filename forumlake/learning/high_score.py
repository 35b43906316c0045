"""Predict the probability that a comment scores high, using features known at posting time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import is_top_level
from forumlake.functions.times import SECONDS_PER_DAY, known_time
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize

_NUM_HASH_FEATURES = 1 << 14
_SECONDS_PER_HOUR = 3_600
_TIME_OF_DAY_BUCKETS = 8
_REGULARIZATION = 1e-4


def build_examples(
    comments: DataFrame, submissions: DataFrame, threshold: int
) -> DataFrame:
    """Return each comment's `id`, timestamp, features and `is_high` label (score > `threshold`).

    Only the submission's timestamp and type are used. Its votes and counts would leak future data.
    """
    threads = submissions.select(
        F.col("id").alias("submission_id"), known_time().alias("opened_utc"), "is_self"
    )
    joined = lookup_join(
        comments.drop("text", "author"), threads, "submission_id", "left"
    )
    features = [feature.alias(name) for name, feature in _features().items()]
    is_high = (F.col("score") > threshold).alias("is_high")
    return materialize(joined.select("id", "created_utc", is_high, *features))


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to examples with a known score.

    Features aren't standardized, so regularization shrinks rare subreddits towards the average.
    """
    hasher = FeatureHasher(
        inputCols=list(_features()),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        regParam=_REGULARIZATION, standardization=False, maxIter=40, tol=1e-4
    )
    labelled = examples.withColumn("label", F.col("is_high").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return `(id, is_high, probability)` for each example."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        "id", "is_high", probability.alias("probability")
    )


def _features() -> dict[str, Column]:
    delay = F.col("created_utc").cast("double") - F.col("opened_utc")
    log_hours = F.log(F.greatest(delay, F.lit(1)) / _SECONDS_PER_HOUR)
    time_of_day = F.pmod("created_utc", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_DAY
    return {
        "log_hours_late": F.when(delay.isNotNull(), log_hours).otherwise(0.0),
        "has_delay": delay.isNotNull(),
        "is_top_level": is_top_level(),
        "in_text_post": F.col("is_self"),
        "part_of_day": F.floor(time_of_day * _TIME_OF_DAY_BUCKETS).cast("string"),
        "community": F.col("subreddit"),
    }
