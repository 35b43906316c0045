"""Score document quality with logistic regression on hashed word unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from forumlake.llm import hashing
from forumlake.llm.ftrl import (
    Example,
    Ftrl,
    Vector,
    sample_labelled_texts,
    probability,
    train,
)

_MAX_BUCKETS = 1 << 22
# Replaces any token equal to the previous one, so that repetition is one feature for all words.
_REPEAT_HASH = hashing.STRIDE


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per hash bucket, followed by the bias term."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        buckets: int = 1 << 18,
        trainer: Ftrl = Ftrl(),
    ) -> QualityClassifier:
        """Train on the full texts of at most `max_examples` labelled documents.

        `labels` has `doc_id` and `label`, where 1 means high quality. Null ids and labels are
        ignored, and duplicate texts count once with their mean label. With no training examples,
        every score is 0.5.
        """
        if not 0 < buckets <= _MAX_BUCKETS:
            raise ValueError(f"Use 1 to {_MAX_BUCKETS} buckets")

        def build_examples(texts: pa.Array, labels: list[float]) -> Iterator[Example]:
            return map(Example, _vectorize(buckets, texts), labels)

        labelled_texts = sample_labelled_texts(docs, labels, max_examples)
        return cls(train(trainer, labelled_texts, build_examples, buckets + 1))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Long texts are not truncated.

        Null and empty texts are scored using only the bias term.
        """
        return probability(
            text, partial(_vectorize, len(self.weights) - 1), self.weights
        )


def _vectorize(buckets: int, texts: pa.Array) -> Iterator[Vector]:
    """Yield a sparse feature vector per text, with a constant bias feature appended.

    Each bucket holds the square root of its relative n-gram frequency, giving a unit L2 norm.
    """
    for tokens in hashing.token_hashes(texts, hashing.SPLIT_PUNCTUATION):
        tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_HASH
        ngrams = np.concatenate([tokens, hashing.ngram_hashes(tokens, 2)])
        bucket_ids = np.sort(((ngrams >> 32) * buckets >> 32).astype(np.int32))
        starts, counts = hashing.find_runs(bucket_ids)
        values = np.sqrt(counts / len(bucket_ids))
        yield Vector(np.append(bucket_ids[starts], buckets), np.append(values, 1))
