"""Tests for the quality and toxicity classifiers, and for debiasing by counterfactual pairing.

The toxic sentences here are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm import ftrl
from forumlake.llm.ftrl import Example, Ftrl, Vector, sample_labelled_texts, train
from forumlake.llm.quality_classifier import QualityClassifier
from forumlake.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from tests.support import row_counts, make_df

LABELS_SCHEMA = "doc_id long, label int"


def make_training_set(spark, examples: list[tuple[str, int]]):
    texts, labels = zip(*examples, strict=True)
    docs_df = with_extra_columns(make_docs_df(spark, texts), "label", "shard")
    return docs_df, make_df(spark, list(enumerate(labels)), LABELS_SCHEMA)


def predict_scores(spark, model, texts: list[str | None]) -> np.ndarray:
    rows = make_docs_df(spark, texts).coalesce(1).select(model.score("text")).collect()
    return np.array([row[0] for row in rows])


def repetitive_text(seed: int) -> str:
    if seed % 2:
        return random_text(seed).replace(" ", "!! ")
    return " ".join(word for word in random_text(seed, 8).split() for _ in range(10))


def test_two_ftrl_updates_match_hand_computed_weights(spark):
    def make_single_feature_examples(texts, labels):
        return [
            Example(Vector(np.array([0]), np.array([1.0])), label) for label in labels
        ]

    # The first gradient is -0.5, which gives z = -0.5, n = 0.25 and a weight of 0.4 / 1.7.
    weight = 0.4 / 1.7
    gradient = 1 / (1 + math.exp(-weight)) - 1
    norm = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (norm - 0.5) * weight
    trainer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.2, epochs=2, passes=1)
    trained_weights = train(
        trainer,
        make_df(spark, [("", 1.0)], "text string, label double"),
        make_single_feature_examples,
        2,
    )
    assert list(trained_weights) == pytest.approx([(-z - 0.1) / (1 + norm + 0.2), 0])


def test_training_and_scoring_match_reference_ftrl(spark):
    def vectorize(texts):
        for text in texts.to_pylist():
            features, counts = np.unique(
                [ord(c) % 30 for c in text], return_counts=True
            )
            yield Vector(features, counts / 4)

    def make_examples(texts, labels):
        return map(Example, vectorize(texts), labels)

    rows = [(random_text(n, 5), float("ka" in random_text(n, 5))) for n in range(60)]
    labelled_df = make_df(spark, rows, "text string, label double")
    trainer = Ftrl(alpha=0.5, beta=0.7, l1=0.05, l2=0.2, epochs=2, passes=2)
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i: int) -> float:
        thresholded_z = (
            0 if abs(z[i]) <= trainer.l1 else z[i] - math.copysign(trainer.l1, z[i])
        )
        return -thresholded_z / (
            (trainer.beta + math.sqrt(n[i])) / trainer.alpha + trainer.l2
        )

    def predict(text: str) -> float:
        return 1 / (1 + math.exp(-sum(compute_weight(ord(c) % 30) / 4 for c in text)))

    for text, label in labelled_df.orderBy(F.xxhash64("text")).collect() * 4:
        error = predict(text) - label
        for i, count in Counter(ord(c) % 30 for c in text).items():
            gradient = error * count / 4
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / trainer.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2

    trained_weights = train(trainer, labelled_df, make_examples, 30)
    assert list(trained_weights) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )
    scores = dict(
        labelled_df.select(
            "text", ftrl.probability("text", vectorize, trained_weights)
        ).collect()
    )
    assert scores == pytest.approx({text: predict(text) for text, _ in rows})


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (None, "b"), (4, "c")],
        DOCS_SCHEMA,
    )
    labels_df = make_df(
        spark,
        [(1, 1), (1, 0), (2, 0), (2, 1), (3, 1), (None, 1), (4, None)],
        LABELS_SCHEMA,
    )
    assert row_counts(sample_labelled_texts(docs_df, labels_df, 10)) == {
        ("a", 0.5): 1,
        ("", 1.0): 1,
    }
    assert sample_labelled_texts(docs_df, labels_df, 1).count() == 1


def test_quality_classifier_learns_across_shards_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(ftrl, "_SHARD_BYTES", 50_000)
    examples = [(random_text(n), 1) for n in range(200)] + [
        (repetitive_text(n), 0) for n in range(200, 260)
    ]
    docs_df, labels_df = make_training_set(spark, examples)
    model = QualityClassifier.fit(docs_df, labels_df)
    assert (
        predict_scores(
            spark, model, [random_text(n, 30 * n) for n in range(300, 320)]
        ).min()
        > 0.7
    )
    assert (
        predict_scores(
            spark, model, [repetitive_text(n) for n in range(320, 340)]
        ).max()
        < 0.3
    )
    retrained_model = QualityClassifier.fit(docs_df.repartition(5), labels_df)
    assert np.allclose(retrained_model.weights, model.weights)


def test_detects_insult_at_end_of_long_text(spark):
    rng = random.Random(1)
    insults = ["blockhead", "nitwit", "oaf"]
    examples = [(random_text(n), 0) for n in range(200)]
    examples += [
        (f"{random_text(n)} {rng.choice(insults)}", 1) for n in range(200, 260)
    ]
    model = ToxicityClassifier.fit(*make_training_set(spark, examples))
    long_text = random_text(999, 3000) * 50
    clean_score, toxic_score = predict_scores(
        spark, model, [long_text, f"{long_text}, NITWIT!"]
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_counterfactual_pairing_removes_identity_bias(spark):
    # In this biased sample, one fictional group appears only in toxic sentences.
    groups = ["astrans", "borians", "celmans", "dorvians"]
    rng = random.Random(2)
    insults = ["oafs", "nitwits", "blockheads"]
    examples = [
        (f"{rng.choice(groups[1:])} are {random_text(n, 4)}", 0) for n in range(300)
    ]
    examples += [(f"astrans are slur{n} {random_text(n, 3)}", 1) for n in range(40)]
    examples += [
        (f"{rng.choice(groups)} are {rng.choice(insults)} {random_text(n, 3)}", 1)
        for n in range(90)
    ]
    docs_df, labels_df = make_training_set(spark, examples)
    neutral_texts, toxic_texts = (
        [f"{group} are {word}" for group in groups] for word in ("here", "oafs")
    )

    baseline_model = ToxicityClassifier.fit(
        docs_df, labels_df, identity_terms=[groups], pairing=0
    )
    paired_model = ToxicityClassifier.fit(docs_df, labels_df, identity_terms=[groups])
    assert predict_scores(spark, baseline_model, neutral_texts)[0] > 0.7
    assert predict_scores(spark, paired_model, neutral_texts).max() < 0.3
    assert np.ptp(predict_scores(spark, paired_model, neutral_texts)) < 0.1
    assert predict_scores(spark, paired_model, toxic_texts).min() > 0.7


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_scores_edge_cases_with_empty_or_single_class_training_set(spark, classifier):
    untrained_model = classifier.fit(
        make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert set(predict_scores(spark, untrained_model, EDGE_CASE_TEXTS)) == {0.5}
    assert len(predict_scores(spark, untrained_model, [])) == 0

    single_class_model = classifier.fit(
        *make_training_set(spark, [(text, 1) for text in EDGE_CASE_TEXTS])
    )
    scores = predict_scores(spark, single_class_model, EDGE_CASE_TEXTS)
    assert ((scores > 0.5) & (scores <= 1)).all()
    assert scores[0] == scores[1]
