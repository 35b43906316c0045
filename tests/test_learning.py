"""Tests that evaluate models on holdout comments or against data with a known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.ml import PipelineModel

from forumlake.learning import recommender, subreddit_classifier, themes, topics
from forumlake.plans.learning import jobs
from forumlake.sources.snapshot import Snapshot
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_rows,
    row_counts,
    comment,
    make_comments_df,
)


@pytest.fixture(scope="module")
def comments(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/forum_comments.parquet")


def split(comments: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dated = comments[comments.created_utc.fillna(0) != 0]
    is_training = dated.created_utc < jobs.HOLDOUT_FROM_UTC
    return dated[is_training], dated[~is_training]


def filter_with_subreddit(comments: pd.DataFrame) -> pd.DataFrame:
    return comments[comments.subreddit.fillna("") != ""]


def rank_by_count(counts: pd.Series) -> list[str]:
    return sorted(counts.index, key=lambda name: (-counts[name], name))


def test_classifier_beats_majority_class_baseline(spark, data_dir, comments, tmp_path):
    training, holdout = split(filter_with_subreddit(comments))
    classes = rank_by_count(training.subreddit.value_counts())[:10]
    path = str(tmp_path / "model")
    result = jobs.predict_comment_subreddit(spark, data_dir, model_path=path).toPandas()

    assert sorted(result.id) == sorted(holdout[holdout.subreddit.isin(classes)].id)
    assert set(result.predicted) <= set(classes)
    accuracy = (result.predicted == result.subreddit).mean()
    assert accuracy >= (result.subreddit == classes[0]).mean() + 0.08

    no_tokens_df = make_comments_df(
        spark, comment("a", text=None), comment("b", text="?!")
    )
    predictions = subreddit_classifier.predict(PipelineModel.load(path), no_tokens_df)
    assert row_counts(predictions, "predicted") == {classes[0]: 2}


def test_single_class_model_always_predicts_that_class(spark):
    df = make_comments_df(spark, comment("a"), comment("b", text=None))
    model = subreddit_classifier.train(df, ["pets"])
    assert row_counts(subreddit_classifier.predict(model, df), "predicted") == {
        "pets": 2
    }


def test_high_score_model_meets_auc_threshold(spark, data_dir, comments, tmp_path):
    _, holdout = split(comments.dropna(subset="score"))
    result = jobs.predict_high_score(
        spark, data_dir, model_path=str(tmp_path / "m")
    ).toPandas()
    assert sorted(result.id) == sorted(holdout.id)
    assert sorted(result[result.is_high].id) == sorted(holdout[holdout.score > 100].id)
    assert result.probability.between(0, 1).all()

    positives, negatives = (
        result[result.is_high == label].probability.to_numpy()
        for label in (True, False)
    )
    roc_auc = (positives[:, None] > negatives).mean()
    assert roc_auc >= 0.7
    assert PipelineModel.load(str(tmp_path / "m")).stages


def test_recommendations_are_unvisited_and_beat_popularity_baseline(
    spark, data_dir, comments
):
    with_author = filter_with_subreddit(
        comments[~comments.author.fillna("").isin(["", "[deleted]"])]
    )
    training, holdout = split(with_author)
    visited = training.groupby("author").subreddit.agg(set)
    visited = visited[visited.map(len) >= 3]
    holdout_visits = defaultdict(set, holdout.groupby("author").subreddit.agg(set))
    popular = rank_by_count(training.groupby("subreddit").author.nunique())

    result = jobs.recommend_subreddits(spark, data_dir).toPandas().groupby("author")
    recommended = result.subreddit.agg(set)
    assert set(recommended.index) == set(visited.index)
    assert all(
        sorted(positions) == list(range(1, 11)) for _, positions in result.position
    )
    assert all(
        len(recommended[author] - seen) == 10 for author, seen in visited.items()
    )

    hits = sum(
        bool(recommended[author] & holdout_visits[author]) for author in visited.index
    )
    baseline_hits = sum(
        bool(
            holdout_visits[author].intersection(
                [name for name in popular if name not in seen][:10]
            )
        )
        for author, seen in visited.items()
    )
    assert hits > baseline_hits


def test_recommends_all_unvisited_subreddits_when_fewer_than_limit(spark):
    visits = {"ann": "abc", "bo": "abcde", "cy": "ef"}
    rows = [
        comment("c", author=author, subreddit=s)
        for author, names in visits.items()
        for s in names
    ]
    recommended = recommender.suggest(make_comments_df(spark, *rows), 10).select(
        "author", "subreddit"
    )
    assert_rows(recommended, [("ann", "d"), ("ann", "e"), ("ann", "f"), ("bo", "f")])


def test_recommends_remaining_subreddits_when_author_visited_almost_all(spark):
    visits = {"bot": range(100), "ann": range(100), "bo": range(99, 102)}
    rows = [
        comment("c", author=author, subreddit=str(n))
        for author in visits
        for n in visits[author]
    ]
    recommended = recommender.suggest(make_comments_df(spark, *rows), 10).where(
        "author = 'bot'"
    )
    assert_rows(recommended, [("bot", 1, "100"), ("bot", 2, "101")])


def test_intra_cluster_similarity_exceeds_inter_cluster_similarity(
    spark, data_dir, comments
):
    result = jobs.cluster_subreddits(spark, data_dir).toPandas().set_index("subreddit")
    comment_counts = filter_with_subreddit(comments).subreddit.value_counts()
    assert result.n_comments.to_dict() == comment_counts[comment_counts >= 10].to_dict()
    assert result.cluster.between(0, 11).all()
    assert result.cluster.nunique() >= 8
    assert result.cluster.value_counts(normalize=True).max() <= 0.6

    stop_words = set(Snapshot(spark, data_dir).stop_words())
    term_counts = defaultdict(Counter)
    for name, text in zip(comments.subreddit, comments.text.fillna(""), strict=True):
        term_counts[name].update(
            set(regex.findall(r"[\p{L}\p{N}]+", text.lower())) - stop_words
        )
    counts = (
        pd.DataFrame([term_counts[name] for name in result.index]).fillna(0).to_numpy()
    )
    tfidf = counts * np.log(len(result) / (counts > 0).sum(axis=0))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    i, j = np.triu_indices(len(result), 1)
    similarity = (tfidf @ tfidf.T)[i, j]
    same_cluster = result.cluster.to_numpy()[i] == result.cluster.to_numpy()[j]
    assert similarity[same_cluster].mean() >= 1.5 * similarity[~same_cluster].mean()


def test_subreddits_without_informative_terms_are_assigned_a_cluster(spark):
    texts = {
        "cats": "purr the",
        "kittens": "purr",
        "cars": "vroom",
        "mute": None,
        "dull": "the",
    }
    df = make_comments_df(
        spark, *[comment(s, subreddit=s, text=text) for s, text in texts.items()]
    )
    result = themes.cluster_subreddits(df, ["the"], 12, 1)
    clusters = dict(result.select("subreddit", "cluster").collect())
    assert set(clusters) == set(texts)
    assert clusters["cats"] == clusters["kittens"] != clusters["cars"]


def test_topic_model_recovers_two_disjoint_vocabularies(spark):
    rng = random.Random(4)
    vocabularies = {name: [f"{name}{n}" for n in range(10)] for name in ("cat", "car")}
    rows = [
        comment(
            f"{name}{n}",
            subreddit=name,
            submission_id=f"s{n // 3}",
            text=" ".join(["the", *rng.choices(words, k=8)]),
            created_utc=rng.choice([0, NEW_YEAR, NEW_YEAR + 40 * DAY]),
        )
        for name, words in vocabularies.items()
        for n in range(90)
    ]
    result = topics.compute_topic_shares(
        make_comments_df(spark, *rows), ["the"], 2
    ).toPandas()

    assert set(result.month) == {"unknown", "2022-01", "2022-02"}
    assert list(result.groupby(["subreddit", "month"]).share.sum()) == pytest.approx(
        [1] * 6
    )
    dominant_topics = result[result.share > 0.9]
    assert len(dominant_topics) == 6
    for row in dominant_topics.itertuples():
        assert sorted(row.top_words.split()) == vocabularies[row.subreddit]


@pytest.fixture(scope="module")
def rare_word_comments(spark):
    """Eight subreddits share 21,000 words. Only the rarest words distinguish the two themes."""
    shared_text = " ".join(f"w{n}" for n in range(21_000))
    rows = []
    for theme in ("cat", "car"):
        theme_text = " ".join(f"{theme}{n}" for n in range(300))
        for name in (f"{theme}s{n}" for n in range(4)):
            rows += [comment(name, subreddit=name, text=shared_text)]
            rows += [
                comment(f"{name}!", subreddit=name, text=theme_text, created_utc=0)
            ]
    return make_comments_df(spark, *rows)


def test_clustering_uses_rare_words(rare_word_comments):
    result = themes.cluster_subreddits(rare_word_comments, [], 2, 1).collect()
    assert len({(row.subreddit[:3], row.cluster) for row in result}) == 2
    assert {row.cluster for row in result} == {0, 1}


def test_topic_model_uses_rare_words(rare_word_comments):
    result = topics.compute_topic_shares(rare_word_comments, [], 8).toPandas()
    assert result.groupby(["subreddit", "month"]).ngroups == 16
    undated = (
        result[result.month == "unknown"]
        .sort_values("share")
        .groupby("subreddit")
        .last()
    )
    assert undated.share.min() > 0.9
    assert len(set(zip(undated.index.str[:3], undated.topic, strict=True))) == 2
    assert undated.topic.nunique() == 2
