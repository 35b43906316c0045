from __future__ import annotations

from forumlake.analytics.reposts import find_reposts
from forumlake.tables import SUBMISSION
from tests.support import assert_rows, make_df, get_executed_plan, submission


def test_reposts_are_compared_with_first_submission_of_same_url(spark):
    rows = [
        submission(
            "9", url="x", url_overridden_by_dest=None, created_utc=100, score=10
        ),
        submission(
            "10", url="other", url_overridden_by_dest="x", created_utc=100, score=3
        ),
        submission("undated", url="x", created_utc=0, subreddit="cars"),
        submission("later", url="x", created_utc=160, subreddit="cars"),
        submission("once", url="X"),
        submission("text", url="x", is_self=True),
        submission("unsure", url="x", is_self=None),
        *(submission(id, url=None) for id in "ab"),
    ]
    assert_rows(
        find_reposts(make_df(spark, rows, SUBMISSION.schema)),
        [
            ("9", "x", "pets", 2, "10", "pets", 0, 7, False),
            ("later", "x", "cars", 3, "10", "pets", 60, -3, True),
            ("undated", "x", "cars", 4, "10", "pets", None, -3, False),
        ],
    )


def test_reposts_of_skewed_url_are_ranked_without_window_function(spark, no_broadcast):
    times = range(1, 900)
    rows = [
        submission(f"s{n}", url="hot", created_utc=n, subreddit=str(n % 3))
        for n in times
    ]
    reposts_df = find_reposts(make_df(spark, rows, SUBMISSION.schema))
    assert "Window" not in get_executed_plan(reposts_df)
    expected = [(f"s{n}", n, n <= 3) for n in range(2, 900)]
    assert_rows(reposts_df.select("id", "position", "is_new_subreddit"), expected)
