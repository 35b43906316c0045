"""Compare estimates with exact results, on enough rows to put the sketches in estimation mode."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from forumlake.analytics import estimates
from forumlake.operators import frames
from forumlake.plans.estimates import jobs
from forumlake.sources.snapshot import Snapshot
from tests.support import DAY, NEW_YEAR, assert_rows, comment, make_comments_df

N_ROWS = 300_000


@pytest.fixture(scope="module")
def comments() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    is_skewed = rng.random(N_ROWS) < 0.5
    authors = np.where(is_skewed, rng.zipf(1.3, N_ROWS), rng.integers(0, 10**6, N_ROWS))
    return pd.DataFrame(
        {
            "subreddit": (rng.zipf(1.4, N_ROWS) % 2_000).astype(str),
            "author": authors.astype(str),
            "score": np.where(is_skewed, 1, rng.integers(-(2**62), 2**62, N_ROWS)),
            "created_utc": NEW_YEAR + rng.integers(0, 120 * DAY, N_ROWS),
        }
    )


@pytest.fixture(scope="module")
def folder(comments, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("estimates")
    comments.to_parquet(path / "forum_comments.parquet", row_group_size=20_000)
    return str(path)


def approx_count(n: int):
    return pytest.approx(n, rel=0.05, abs=2)


def test_distinct_authors_are_within_five_percent(spark, comments, folder):
    groups = {("subreddit", name): rows for name, rows in comments.groupby("subreddit")}
    groups["all", ""] = comments
    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_distinct_authors(spark, folder).collect()
    }
    assert actual == {
        key: (len(rows), approx_count(rows.author.nunique()))
        for key, rows in groups.items()
    }


def test_distinct_authors_include_empty_string_and_exclude_null(spark):
    pairs = [("", ""), ("", None), ("pets", None), (None, "ann")]
    df = make_comments_df(
        spark, *[comment("c", subreddit=s, author=a) for s, a in pairs]
    )
    assert_rows(
        estimates.estimate_distinct_authors(df),
        [("all", "", 4, 2), ("subreddit", "", 2, 1), ("subreddit", "pets", 1, 0)],
    )


def test_monthly_reach_is_within_five_percent(spark, comments, folder):
    months = pd.to_datetime(comments.created_utc, unit="s").dt.strftime("%Y-%m")
    authors = comments.author
    assert sorted(map(tuple, jobs.approx_monthly_reach(spark, folder).collect())) == [
        (
            month,
            (months == month).sum(),
            approx_count(authors[months == month].nunique()),
            approx_count(authors[months <= month].nunique()),
        )
        for month in sorted(set(months))
    ]


def test_stored_sketches_support_incremental_updates_and_range_queries(
    spark, comments, folder, warehouse
):
    for predicate in ("score = 1", "score <> 1"):
        estimates.update_monthly_author_sketches(
            Snapshot(spark, folder).comments.where(predicate), warehouse
        )
    in_range = comments[
        comments.created_utc.between(NEW_YEAR + 31 * DAY, NEW_YEAR + 90 * DAY - 1)
    ]
    actual = estimates.estimate_reach_between(warehouse, "2022-02", "2022-03").first()
    assert tuple(actual) == (len(in_range), approx_count(in_range.author.nunique()))
    assert_rows(
        estimates.estimate_reach_between(warehouse, "1999-01", "1999-12"), [(0, 0)]
    )


@pytest.fixture(params=[1 << 40, 1 << 10], ids=["one level", "two levels"])
def merge_levels(request, monkeypatch):
    monkeypatch.setattr(frames, "_BYTES_PER_SPLIT", request.param)


@pytest.mark.usefixtures("merge_levels")
def test_histogram_bounds_are_input_values_within_rank_tolerance(
    spark, comments, folder
):
    result = (
        jobs.approx_column_histograms(spark, folder).toPandas().sort_values("bound_no")
    )
    for name in ("score", "created_utc"):
        bounds = result[result.column_name == name].bound.to_numpy()
        values = np.sort(comments[name])
        target_ranks = np.linspace(0, N_ROWS, 501)
        tolerance = N_ROWS / 1_000 + 1
        assert (bounds[0], bounds[500]) == (values[0], values[-1])
        assert np.isin(bounds, values).all()
        assert (bounds[:-1] <= bounds[1:]).all()
        assert (
            np.searchsorted(values, bounds, "left") <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, bounds, "right") >= target_ranks - tolerance
        ).all()


@pytest.mark.usefixtures("merge_levels")
def test_common_values_include_heavy_hitters_and_exclude_rare_values(
    spark, comments, folder
):
    result = jobs.approx_common_values(spark, folder).collect()
    for name in ("subreddit", "author"):
        exact_counts = Counter(comments[name])
        estimated_counts = {
            row.value: row.n for row in result if row.column_name == name
        }
        assert {value for value, n in exact_counts.items() if n > N_ROWS / 500} <= set(
            estimated_counts
        )
        for value, n in estimated_counts.items():
            assert exact_counts[value] >= N_ROWS / 1_000 >= abs(n - exact_counts[value])
