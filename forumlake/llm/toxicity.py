"""A toxicity classifier that mitigates false positives on texts that mention identity terms.

It is logistic regression on the words and stems of a text, trained with counterfactual logit
pairing (Garg et al., AIES 2019). The identity terms of each labelled text are swapped for others in
the same group, and the squared logit difference is added to the loss.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm import hashing
from forumlake.llm.ftrl import (
    Example,
    Ftrl,
    Vector,
    sample_labelled_texts,
    probability,
    train,
)

# Neutral English identity terms. Terms in the same row are interchangeable.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("straight", "heterosexual", "gay", "lesbian", "homosexual", "bisexual", "queer"),
    (
        "christian",
        "catholic",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    (
        "american",
        "mexican",
        "chinese",
        "japanese",
        "indian",
        "nigerian",
        "german",
        "french",
    ),
    ("young", "teenage", "elderly", "blind", "deaf", "disabled", "autistic"),
)

MAX_EXAMPLES = 50_000

# Critical value of the G statistic at p = 0.005.
_G_TEST_THRESHOLD = 7.88
_STEM_BYTES = (3, 5, 7)
_PASSAGE_WORDS = 1_000
_MAX_WORDS = 1 << 20
_TRAINER = Ftrl(alpha=1.5, beta=1.0, l1=1.5, l2=0.0, epochs=3, passes=4)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model: identity term hashes, feature hashes and weights, with the bias last."""

    identities: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        **options: Any,
    ) -> ToxicityClassifier:
        """Train on at most `max_examples` labelled texts, either sentences or whole documents.

        `labels` has `doc_id` and `label`, where 1 is toxic. Null ids, null labels and other columns
        are ignored. Duplicate texts count once, with their mean label. With no examples, every
        score is 0.5. `options` are passed to `fit_examples`.
        """
        return cls.fit_examples(
            sample_labelled_texts(docs, labels, max_examples), **options
        )

    @classmethod
    def fit_examples(
        cls,
        labelled: DataFrame,
        *,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        pairing: float = 1.0,
        trainer: Ftrl = _TRAINER,
    ) -> ToxicityClassifier:
        """Train on a `(text, label)` sample, such as one from `ftrl.sample_labelled_texts`.

        The features are the identity terms and the words and stems that are significantly more
        common in toxic texts. A feature's value is at least 1 if it occurs, and grows with the
        logarithm of its count per thousand words, so text length neither dilutes an insult nor
        inflates the score. The bias is corrected to a balanced class prior, so scores don't depend
        on the proportion of toxic texts in the sample.

        Args:
            identity_terms: Groups of single words that should be interchangeable.
            pairing: Weight of the counterfactual penalty relative to the log loss. 0 disables it.
        """
        groups = [_hash_identity_terms(group) for group in identity_terms]
        identities = np.concatenate([np.empty(0, np.uint64), *groups])
        n_toxic, n_texts = labelled.agg(
            F.zeroifnull(F.sum("label")), F.count("*")
        ).first()
        vocabulary = np.union1d(
            _select_toxic_words(labelled, identities, n_toxic, n_texts), identities
        )
        swaps = (
            _build_identity_swaps([vocabulary.searchsorted(group) for group in groups])
            if pairing
            else []
        )
        make_examples = partial(
            _generate_examples,
            partial(_vectorize, identities, vocabulary),
            swaps,
            pairing,
        )
        weights = train(trainer, labelled, make_examples, len(vocabulary) + 1)
        if 0 < n_toxic < n_texts:
            weights[-1] += math.log((n_texts - n_toxic) / n_toxic)
        return cls(identities, vocabulary, weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. With no words, only the bias is used."""
        return probability(
            text, partial(_vectorize, self.identities, self.vocabulary), self.weights
        )


def _count_words(
    texts: pa.Array, identities: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's distinct word and stem hashes, and their counts.

    Stem hashes are offset to distinguish them from word hashes. Identity terms aren't stemmed,
    because their stems would remain after the term is swapped.
    """
    may_be_identity = np.zeros(1 << 16, bool)
    may_be_identity[identities >> 48] = True
    hash_tokens = partial(hashing.token_hashes, texts, hashing.DROP_PUNCTUATION)
    for word_hashes, *prefix_hashes in zip(
        hash_tokens(), *map(hash_tokens, _STEM_BYTES), strict=True
    ):
        stems = np.array(prefix_hashes) + np.array(_STEM_BYTES, np.uint64)[:, None]
        if may_be_identity[word_hashes >> 48].any():
            stems = stems[:, ~np.isin(word_hashes, identities)]
        words = np.sort(np.append(word_hashes, stems))
        starts, counts = hashing.find_runs(words)
        yield words[starts], counts


def _hash_identity_terms(group: Sequence[str]) -> np.ndarray:
    hashes = list(
        hashing.token_hashes(pa.array(group, pa.string()), hashing.DROP_PUNCTUATION)
    )
    if {len(words) for words in hashes} != {1}:
        raise ValueError(f"Identity terms must be single words: {group}")
    return np.concatenate(hashes)


def _select_toxic_words(
    labelled: DataFrame, identities: np.ndarray, n_toxic: float, n_texts: int
) -> np.ndarray:
    """Return the hashes of the words that a G-test finds to be more common in toxic texts."""

    @F.arrow_udf("array<long>")
    def word_set(texts: pa.Array) -> pa.Array:
        word_sets = [
            words.view(np.int64) for words, _ in _count_words(texts, identities)
        ]
        return pa.array(word_sets, pa.list_(pa.int64()))

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.zeroifnull(k * F.log(F.try_divide(k, total)))
            for k in (positives, total - positives)
        )

    total_toxic = F.lit(n_toxic)
    total_texts = F.lit(n_texts)
    toxic, texts = F.col("toxic"), F.col("texts")
    g_statistic = 2 * (
        log_likelihood(toxic, texts)
        + log_likelihood(total_toxic - toxic, total_texts - texts)
        - log_likelihood(total_toxic, total_texts)
    )
    significant_words = (
        labelled.select("label", F.explode_outer(word_set("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("word").alias("texts"))
        .where(
            (texts > 0)
            & (toxic * total_texts > total_toxic * texts)
            & (g_statistic > _G_TEST_THRESHOLD)
        )
        .select("word")
        .limit(_MAX_WORDS + 1)
        .toArrow()
    )
    if len(significant_words) > _MAX_WORDS:
        raise ValueError(
            f"Over {_MAX_WORDS} words are significant; train on fewer examples"
        )
    return significant_words["word"].to_numpy().view(np.uint64)


def _vectorize(
    identities: np.ndarray, vocabulary: np.ndarray, texts: pa.Array
) -> Iterator[Vector]:
    padded_vocabulary = np.append(vocabulary, np.uint64(0))
    for words, counts in _count_words(texts, identities):
        indices = vocabulary.searchsorted(words)
        in_vocabulary = padded_vocabulary[indices] == words
        features = np.append(indices[in_vocabulary], len(vocabulary))
        n_passages = max(counts.sum() / (1 + len(_STEM_BYTES)) / _PASSAGE_WORDS, 1)
        yield Vector(
            features,
            1 + np.log(np.append(counts[in_vocabulary] / n_passages, 1).clip(min=1)),
        )


def _build_identity_swaps(groups: list[np.ndarray]) -> list[dict[int, int]]:
    """Return enough rotations of the groups to map each term to every other term in its group."""
    return [
        {
            int(term): int(replacement)
            for group in groups
            for term, replacement in zip(group, np.roll(group, shift), strict=True)
        }
        for shift in range(1, max(map(len, groups), default=0))
    ]


def _generate_examples(
    vectorize: Callable[[pa.Array], Iterator[Vector]],
    swaps: list[dict[int, int]],
    pairing: float,
    texts: pa.Array,
    labels: list[float],
) -> Iterator[Example]:
    """Yield a labelled example per text and an unlabelled difference vector per counterfactual."""
    for vector, label in zip(vectorize(texts), labels, strict=True):
        yield Example(vector, label)
        feature_values = dict(
            zip(vector.features.tolist(), vector.values.tolist(), strict=True)
        )
        for swap in swaps:
            deltas = Counter()
            for term in swap.keys() & feature_values.keys():
                deltas[term] += feature_values[term]
                deltas[swap[term]] -= feature_values[term]
            if changed := sorted(term for term, value in deltas.items() if value):
                difference = Vector(
                    np.array(changed), np.array([deltas[n] for n in changed])
                )
                yield Example(difference, None, pairing / len(swaps))
