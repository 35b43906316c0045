"""Recommend subreddits to authors, based on co-occurrence with their favourite subreddits.

An author's favourites are the three subreddits where they comment most. For each favourite, the
model stores the share of authors with that favourite who comment in each other subreddit. An
author's score for a subreddit is the maximum of that share across their favourites, or the
subreddit's share of all authors if that is higher.

Training costs three rows per author-subreddit pair, even for a bot that comments everywhere.
Because a score is a maximum, the top `k` unvisited subreddits all fall within the top
`k + n_visited` of the favourites' rankings. Recommendations are therefore exact without scoring
every author against every subreddit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import has_author, has_subreddit
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.ranking import top_per_group, with_position_in_group
from forumlake.storage.scratch import materialize

_NUM_FAVOURITES = 3
# Sentinel added to every author's favourites, so its ranking is overall popularity.
_GLOBAL_RANKING_KEY = ""
# Smoothing pseudocount added to the denominator, to down-weight shares based on few authors.
_PRIOR_AUTHOR_COUNT = 20
_PAGE_SIZE = 32


def suggest(comments: DataFrame, k: int, min_subreddits: int = 3) -> DataFrame:
    """Return `(author, position, subreddit)`: `k` subreddits that each author hasn't commented in.

    Authors in fewer than `min_subreddits` subreddits are used for training but get no results.
    """
    interactions = materialize(
        comments.where(has_author() & has_subreddit())
        .groupBy("author", "subreddit")
        .count()
    )
    preferences = materialize(_build_author_preferences(interactions))
    rankings = materialize(_build_candidate_rankings(interactions, preferences))

    n_pages = F.ceil(F.col("depth") / _PAGE_SIZE)
    # Materialize because the join strategy depends on size, and size estimates ignore explode().
    pages_to_read = materialize(
        preferences.where(F.col("n_visited") >= min_subreddits)
        .withColumns(
            {"depth": F.col("n_visited") + k, "favourite": F.explode("favourites")}
        )
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), n_pages)))
        .select("author", "depth", _page_key())
    )
    within_depth = F.filter("entries", lambda entry: entry.rank <= F.col("depth"))
    candidates = lookup_join(pages_to_read, rankings, "page").select(
        "author", F.inline(within_depth)
    )
    # The remaining steps reuse one shuffle. There are at most five rows per author and subreddit.
    scores = (
        union_all([candidates, interactions])
        .repartition("author")
        .groupBy("author", "subreddit")
        .agg(F.max("share").alias("score"), F.max("count").alias("n_visits"))
        .where(F.isnull("n_visits"))
    )
    recommendations = top_per_group(scores, "author", [F.desc("score"), "subreddit"], k)
    return recommendations.select("author", "position", "subreddit")


def _build_author_preferences(interactions: DataFrame) -> DataFrame:
    """Return each author's `favourites` and the number of subreddits they have commented in."""
    count_desc_order = [F.desc("count"), F.xxhash64("author", "subreddit")]
    favourites = (
        top_per_group(interactions, "author", count_desc_order, _NUM_FAVOURITES)
        .groupBy("author")
        .agg(
            F.array_append(F.collect_list("subreddit"), _GLOBAL_RANKING_KEY).alias(
                "favourites"
            )
        )
    )
    return favourites.join(
        interactions.groupBy("author").agg(F.count("*").alias("n_visited")), "author"
    )


def _build_candidate_rankings(
    interactions: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return each favourite's ranking of subreddits, in pages of `(rank, subreddit, share)`."""
    favourites = preferences.select(F.explode("favourites").alias("favourite"))
    author_counts = favourites.groupBy("favourite").agg(F.count("*").alias("n_fans"))
    cooccurrences = (
        lookup_join(interactions, preferences, "author")
        .select(F.explode("favourites").alias("favourite"), "subreddit")
        .groupBy("favourite", "subreddit")
        .count()
    )
    # The global ranking contains every subreddit, which is too large for one window partition.
    ranked = with_position_in_group(
        cooccurrences, "favourite", [F.desc("count"), "subreddit"]
    )
    share = F.col("count") / (F.col("n_fans") + _PRIOR_AUTHOR_COUNT)
    return (
        ranked.withColumnRenamed("position", "rank")
        .join(author_counts, "favourite")
        .withColumns({"share": share, "page_no": F.ceil(F.col("rank") / _PAGE_SIZE)})
        .groupBy("favourite", "page_no")
        .agg(F.collect_list(F.struct("rank", "subreddit", "share")).alias("entries"))
        .select(_page_key(), "entries")
    )


def _page_key() -> Column:
    """Combine the page number and favourite into a single join key."""
    return F.concat_ws(":", "page_no", "favourite").alias("page")
