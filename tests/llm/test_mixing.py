"""Test that sampling probabilities satisfy all target marginals and the sample follows them."""

from __future__ import annotations

import random

import pytest

from forumlake.llm import mixing
from forumlake.llm.mixing import sample_mixture, with_topics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    split_words,
    with_extra_columns,
)
from tests.support import row_counts, make_df

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)


def skewed_rows() -> list[tuple]:
    """Generate rows skewed towards one source whose language distribution differs from the rest."""
    rng, rows = random.Random(2), []
    for n in range(6000):
        source = rng.choices(["big", "small", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "big" else [1, 1])[0]
        rows.append(
            (n, "", source, lang, rng.choice([0, 0, 1, 2]), rng.randint(50, 150))
        )
    return rows


def test_expected_and_sampled_tokens_match_all_target_marginals(spark, no_broadcast):
    targets = {"source": {"big": 2, "small": 1, None: 1}, "lang": 0.0, "topic": 0.5}
    result = sample_mixture(
        make_df(spark, skewed_rows(), SCHEMA), targets, 0.4
    ).toPandas()
    topic_weights = result.groupby("topic").n_tokens.sum() ** 0.5
    expected_shares = {
        "source": [0.5, 0.25, 0.25],
        "lang": [0.5, 0.5],
        "topic": list(topic_weights / topic_weights.sum()),
    }
    token_budget = 0.4 * result.n_tokens.sum()
    assert result.probability.max() == 1
    for row_weights, tolerance in (
        (result.probability, 0.005),
        (result.selected, 0.08),
    ):
        for column, shares in expected_shares.items():
            tokens = (
                (result.n_tokens * row_weights)
                .groupby(result[column], dropna=False)
                .sum()
            )
            assert list(tokens / token_budget) == pytest.approx(shares, rel=tolerance)


@pytest.mark.parametrize("most_broadcast_cells", [5, 100])
def test_sweeps_match_reference_iterative_proportional_fitting(
    spark, monkeypatch, most_broadcast_cells
):
    monkeypatch.setattr(mixing, "_MOST_BROADCAST_CELLS", most_broadcast_cells)
    targets = {"source": 0.3, "lang": 0.0}
    result = sample_mixture(
        make_df(spark, skewed_rows(), SCHEMA), targets, 0.4, max_sweeps=2
    ).toPandas()
    tokens = result.n_tokens
    rate = result.n_tokens * 0 + 0.4
    for column, exponent in list(targets.items()) * 2:
        levels = result[column].fillna("none")
        weights = tokens.groupby(levels).sum() ** exponent
        expected_tokens = (tokens * rate.clip(upper=1)).groupby(levels).sum()
        rate *= levels.map(
            weights / weights.sum() * 0.4 * tokens.sum() / expected_tokens
        )
    assert list(result.probability) == pytest.approx(list(rate.clip(upper=1)))


def test_edge_case_probabilities_match_hand_computed_values(spark):
    # The budget is 100 of 400 tokens: 50 from each target source that has any tokens.
    rows = [(1, "x", "a", None, 0, 100)] * 2 + [(None, None, "b", None, 0, 100)]
    rows += [(2, "", "b", None, 0, None), (3, "", "b", None, 0, -5)]
    rows += [(4, "", "unlisted", None, 0, 100)]
    docs = with_extra_columns(
        make_df(spark, rows, SCHEMA), "cell", "draw", "probability"
    )
    result = sample_mixture(
        docs, {"source": {"a": 1, "b": 1, "absent": 5}, "lang": 1.0}, 0.25
    )
    assert row_counts(result, "doc_id", "probability", "draw") == {
        (1, 0.25, "draw"): 2,
        **{(doc_id, 0.5, "draw"): 1 for doc_id in (None, 2, 3)},
        (4, 0.0, "draw"): 1,
    }
    assert len(row_counts(result.where("doc_id = 1"), "selected")) == 1


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(spark, skewed_rows()[:300], SCHEMA)

    def sample_ids(df, seed: int):
        return row_counts(
            sample_mixture(df, {"source": 1.0}, seed=seed).where("selected"), "doc_id"
        )

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(7), 1) != sample_ids(docs, 2)
    )


def test_infeasible_target_caps_probability_at_one_and_warns(spark, caplog):
    rows = [(1, "", "a", None, 0, 990), (2, "", "b", None, 0, 10)]
    result = sample_mixture(make_df(spark, rows, SCHEMA), {"source": 0.0}, 0.99)
    assert row_counts(result, "source", "probability") == {("a", 0.5): 1, ("b", 1.0): 1}
    assert "misses a target" in caplog.text


def test_empty_input_returns_empty_mixture(spark):
    assert sample_mixture(
        make_df(spark, [], SCHEMA), {"source": 0.5, "lang": {"en": 1}}
    ).isEmpty()


def test_texts_with_shared_vocabulary_get_same_topic(spark):
    prefixes = [f"subject{n} " * 30 for n in range(12)]
    texts = [prefix + random_text(k, 25) for prefix in prefixes for k in range(3)]
    texts += [*EDGE_CASE_TEXTS, random_text(1, 200_000)]
    rows_by_id = collect_by_id(
        with_topics(with_extra_columns(make_docs_df(spark, texts), "words", "topic"))
    )
    topics = [rows_by_id[n].topic for n in range(len(texts))]
    assert topics[:36] == [topic for topic in topics[:36:3] for _ in range(3)]
    assert set(topics) == {0, 1, 2, 3}
    assert topics[36:38] == [0, 0]
    assert [rows_by_id[n].n_tokens for n in range(len(texts))] == [
        len(split_words(t)) for t in texts
    ]
