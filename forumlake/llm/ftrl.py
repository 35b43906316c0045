"""Train sparse logistic regression with FTRL-Proximal (McMahan et al., KDD 2013).

Labelled texts are hash-partitioned into shards of bounded size. Each shard's task starts from the
shared state and makes one update per example. Spark then averages the shard states for the next
epoch (iterative parameter mixing). Shard assignment and example order depend only on the texts, so
input partitioning and task retries do not affect the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import text_or_empty
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.storage.scratch import materialize

_SHARD_BYTES = 8 << 20
_BYTES_PER_EXAMPLE = 200
_MAX_EXAMPLES = 2_000_000


class Vector(NamedTuple):
    """A sparse vector with unique feature indices."""

    features: np.ndarray
    values: np.ndarray


class Example(NamedTuple):
    """A training example with a label in [0, 1], or `None` to target a margin of 0."""

    vector: Vector
    label: float | None
    weight: float = 1.0


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters and update rule.

    The per-feature learning rate is `alpha / (beta + L2 norm of past gradients)`. Each shard makes
    `passes` passes over its examples per epoch, and shard states are averaged after every epoch.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 2
    passes: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, z: np.ndarray, n: np.ndarray, example: Example) -> None:
        features, values = example.vector
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        margin = weights @ values
        error = margin if example.label is None else _sigmoid(margin) - example.label
        gradient = example.weight * error * values
        n[features] = new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def train(
    trainer: Ftrl,
    labelled: DataFrame,
    build_examples: Callable[[pa.Array, list[float]], Iterable[Example]],
    n_features: int,
) -> np.ndarray:
    """Return the weights learned from `(text, label)` rows, or all zeros for empty input."""
    total_bytes = (
        labelled.agg(F.sum(F.octet_length("text") + _BYTES_PER_EXAMPLE)).first()[0] or 0
    )
    shards = labelled.withColumn("draw", F.xxhash64("text")).withColumn(
        "shard", F.pmod("draw", F.lit(total_bytes // _SHARD_BYTES + 1))
    )
    state = np.zeros((2, n_features))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        examples = list(
            build_examples(shard["text"].combine_chunks(), shard["label"].to_pylist())
        )
        z, n = state.copy()
        for example in examples * trainer.passes:
            trainer.update(z, n, example)
        changed = np.flatnonzero(n != state[1])
        return pa.table({"feature": changed, "z": z[changed], "n": n[changed]})

    with prompt_shuffle_cleanup(labelled.sparkSession):
        for _ in range(trainer.epochs):
            means = (
                shards.groupBy("shard")
                .applyInArrow(train_shard, "feature long, z double, n double")
                .groupBy("feature")
                .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
                .toArrow()
            )
            state[:, means["feature"].to_numpy()] = (
                means["z"].to_numpy(),
                means["n"].to_numpy(),
            )
    return trainer.weights(*state)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `(text, label)` for a hash-based sample of at most `max_examples` labelled ids.

    `labels` has `doc_id` and a `label` of 0 or 1. Rows with a null in either column are ignored.
    Texts labelled more than once, under one or more ids, are deduplicated and get their mean label.
    """
    if not 0 < max_examples <= _MAX_EXAMPLES:
        raise ValueError(f"Train on 1 to {_MAX_EXAMPLES} examples")
    sample = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        return materialize(texts.groupBy("text").agg(F.avg("label").alias("label")))


def probability(
    text: Column | str,
    vectorize: Callable[[pa.Array], Iterator[Vector]],
    weights: np.ndarray,
) -> Column:
    """Score each text as the sigmoid of the dot product of its sparse vector and the weights."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = (weights[features] @ values for features, values in vectorize(texts))
        return pa.array(_sigmoid(np.fromiter(margins, np.float64)))

    return score(text)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
