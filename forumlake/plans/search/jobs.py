"""Full-text search over the stored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.ingest.loader import load
from forumlake.plans.workspace import create_warehouse
from forumlake.search import analysis, saved
from forumlake.search.index import SearchIndex
from forumlake.sources.snapshot import Snapshot
from forumlake.tables import COMMENT


def add_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the comments with a lexeme column, and return each comment's id and lexemes."""
    data = Snapshot(spark, data_dir)
    stored_df = analysis.store_with_lexemes(
        data.comments, data.stop_words(), create_warehouse(data)
    )
    return stored_df.select("id", "tsv")


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index from lexeme to comment, and return all postings."""
    data = Snapshot(spark, data_dir)
    return SearchIndex.build(
        data.comments, data.stop_words(), create_warehouse(data)
    ).postings()


def search_text(
    spark: SparkSession, data_dir: str, terms: str = "gardens"
) -> DataFrame:
    """Index the comments, then query the index for those matching `terms` in any inflection."""
    data = Snapshot(spark, data_dir)
    index = SearchIndex.build(data.comments, data.stop_words(), create_warehouse(data))
    return index.search(terms, data.comments)


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, load the dumps, then index only new comments and return their postings."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data, COMMENT)
    index = SearchIndex.build(warehouse.read(COMMENT), data.stop_words(), warehouse)
    load(data.dumps, warehouse, [COMMENT])
    return index.update()


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the comments that contain all of its terms."""
    return _match_saved_searches(Snapshot(spark, data_dir), "subreddit", "score")


def search_top_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each saved search's `k` highest-scoring comments, with their thread titles."""
    data = Snapshot(spark, data_dir)
    return saved.top_hits(
        _match_saved_searches(data, "submission_id", "score"), data.submissions, k
    )


def search_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of comments matching each saved search."""
    data = Snapshot(spark, data_dir)
    return saved.monthly_trend(
        data.comments, data.read("saved_searches"), data.stop_words()
    )


def subreddit_top_lexemes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each subreddit's top `k` lexemes by document frequency across its comments."""
    data = Snapshot(spark, data_dir)
    return analysis.top_lexemes(data.comments, data.stop_words(), k)


def _match_saved_searches(data: Snapshot, *columns: str) -> DataFrame:
    comments = data.comments.select("id", "text", *columns)
    return saved.match_searches(
        comments, data.read("saved_searches"), data.stop_words()
    )
