"""Evaluate many saved searches in a single pass over the comments."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.browse import score_desc_order
from forumlake.functions.text import lexemes
from forumlake.functions.times import has_time, month_label, month_number
from forumlake.operators.frames import estimated_bytes
from forumlake.operators.joins import lookup_join
from forumlake.operators.ranking import top_per_group
from forumlake.search.analysis import with_lexemes
from forumlake.storage.scratch import materialize

# Measured as Parquet size; enough for about a million searches.
MAX_BROADCAST_BYTES = 16 << 20
_LEXEME_SALT_BUCKETS = 64


def match_searches(
    comments: DataFrame,
    searches: DataFrame,
    stop_words: Collection[str],
    *,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each `(search_id, terms)` to every comment that contains all of its lexemes.

    Returns `search_id`, `comment_id` and the remaining comment columns except `text`.
    """
    queries = parse_searches(searches, stop_words)
    return match_parsed_searches(comments, queries, stop_words, most_broadcast_bytes)


def parse_searches(searches: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Materialize each search's lexemes as `(search_id, wanted)`, dropping searches with none."""
    parsed = searches.select(
        "search_id", lexemes(F.col("terms"), stop_words).alias("wanted")
    )
    return materialize(parsed.where(F.size("wanted") > 0))


def match_parsed_searches(
    comments: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    most_broadcast_bytes: int,
) -> DataFrame:
    """Match already parsed searches against the comments. See `match_searches`."""
    vectors = with_lexemes(comments, stop_words)
    columns = ["search_id", *[name for name in comments.columns if name != "text"]]

    if estimated_bytes(queries) <= most_broadcast_bytes:
        hits = _match_by_broadcast_join(vectors, queries).select(*columns)
    else:
        hits = _match_by_shuffle_join(vectors, queries, columns)
    return hits.withColumnRenamed("id", "comment_id")


def top_hits(hits: DataFrame, submissions: DataFrame, k: int) -> DataFrame:
    """Return each search's top `k` hits by score, with thread titles and the total hit count."""
    hits = materialize(hits.select("search_id", "comment_id", "score", "submission_id"))
    hit_counts = hits.groupBy("search_id").agg(F.count("*").alias("n_hits"))
    top_k = materialize(
        top_per_group(hits, "search_id", score_desc_order("comment_id"), k)
    )
    titles = submissions.select(F.col("id").alias("submission_id"), "title")
    return (
        lookup_join(top_k, titles, "submission_id", "left")
        .join(hit_counts, "search_id")
        .select("search_id", "position", "comment_id", "score", "title", "n_hits")
    )


def monthly_trend(
    comments: DataFrame, searches: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return each search's monthly hit count and share of comments, including zero counts."""
    dated_comments = comments.where(has_time()).select(
        "id", "text", month_number(F.col("created_utc")).alias("month_no")
    )
    hit_counts = (
        match_searches(dated_comments, searches, stop_words)
        .groupBy("search_id", "month_no")
        .count()
    )

    # One entry per calendar month, so the collected list stays small regardless of input size.
    monthly_totals = dated_comments.groupBy("month_no").agg(
        F.count("*").alias("n_comments")
    )
    totals_subquery = monthly_totals.agg(
        F.collect_list(F.struct("month_no", "n_comments"))
    ).scalar()
    search_months = searches.select(
        "search_id", totals_subquery.alias("months")
    ).select("search_id", F.inline("months"))
    n_hits = F.coalesce("count", F.lit(0))
    return search_months.join(hit_counts, ["search_id", "month_no"], "left").select(
        "search_id",
        month_label(F.col("month_no")).alias("month"),
        n_hits.alias("n_hits"),
        "n_comments",
        (n_hits / F.col("n_comments")).alias("share"),
    )


def _match_by_broadcast_join(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Match with a broadcast join to avoid a shuffle.

    The join key is each search's longest lexeme, which tends to be the most selective. The other
    lexemes are checked by a filter, so the join produces no duplicate pairs.
    """
    lexeme_lengths = F.transform(
        "wanted", lambda lexeme: F.struct(F.length(lexeme), lexeme.alias("word"))
    )
    keyed_queries = queries.withColumn("lexeme", F.array_max(lexeme_lengths)["word"])
    return (
        vectors.withColumn("lexeme", F.explode("tsv"))
        .join(F.broadcast(keyed_queries), "lexeme")
        .where((F.size("wanted") == 1) | (F.size(F.array_except("wanted", "tsv")) == 0))
    )


def _match_by_shuffle_join(
    vectors: DataFrame, queries: DataFrame, columns: list[str]
) -> DataFrame:
    """Match with a shuffle join on all lexemes, salted to reduce skew from very common ones."""
    comment_lexemes = vectors.withColumn("lexeme", F.explode("tsv")).withColumn(
        "slice", F.pmod(F.hash("id"), F.lit(_LEXEME_SALT_BUCKETS))
    )
    query_lexemes = queries.select(
        "search_id",
        F.size("wanted").alias("n_wanted"),
        F.explode("wanted").alias("lexeme"),
    ).withColumn("slice", F.explode(F.lit(list(range(_LEXEME_SALT_BUCKETS)))))
    match_counts = (
        comment_lexemes.join(query_lexemes, ["lexeme", "slice"])
        .groupBy(*columns, "n_wanted")
        .agg(F.count_distinct("lexeme").alias("n_found"))
    )
    return match_counts.where(F.col("n_found") == F.col("n_wanted")).select(*columns)
