"""Find the pairs of subreddits that share commenters, with exact counts.

An author in `d` subreddits generates about `d * d / 2` pairs, so a few bots that comment
everywhere would dominate the self-join. Two techniques handle this skew without approximation:

- The authors active in the most subreddits are each assigned a bit, and every subreddit stores a
  bitmask of those in its audience. Their contribution to a pair is then a bit count. They generate
  a candidate pair only if they alone meet the threshold, and only once, so every such candidate
  appears in the result.
- For other authors active in many subreddits, the join is split into tiles across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import has_author, has_subreddit
from forumlake.operators.frames import shuffle_partitions
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize

_MASK_BITS = 63
_SUBREDDITS_PER_TILE = 128


def compute_audience_overlap(
    comments: DataFrame, min_shared: int, *, mask_bits: int = _MASK_BITS
) -> DataFrame:
    """Return subreddit pairs sharing at least `min_shared` authors, with Jaccard similarity."""
    memberships = materialize(
        comments.where(has_author() & has_subreddit())
        .select("author", "subreddit")
        .distinct()
    )
    subreddit_counts = materialize(
        memberships.groupBy("author")
        .agg(F.count("*").alias("span"))
        .where(F.col("span") > 1)
    )
    author_bit = _top_author_bit(subreddit_counts, mask_bits)
    audiences = materialize(
        memberships.groupBy("subreddit")
        .agg(F.count("*").alias("size"), F.bit_or(author_bit).alias("mask"))
        .where(F.col("size") >= min_shared)
        .withColumn("code", F.monotonically_increasing_id())
    )

    encoded = lookup_join(
        memberships, audiences.select("subreddit", "code", "mask"), "subreddit"
    )
    encoded = lookup_join(
        encoded.drop("subreddit"), subreddit_counts, "author", keys_like=memberships
    )
    pairs = _count_shared_authors(encoded.withColumn("bit", author_bit), min_shared)
    return _name_pairs(materialize(pairs), audiences)


def _top_author_bit(subreddit_counts: DataFrame, mask_bits: int) -> Column:
    """Map the top authors by subreddit count to unique bits, lowest first, and all others to 0."""
    top_authors = [
        row.author
        for row in subreddit_counts.orderBy(F.desc("span"), "author").take(mask_bits)
    ]
    bit_by_author = F.map_from_arrays(
        F.lit(top_authors).cast("array<string>"),
        F.lit([1 << rank for rank in range(len(top_authors))]).cast("array<long>"),
    )
    return F.when(
        F.col("author").isin(top_authors), bit_by_author[F.col("author")]
    ).otherwise(0)


def _count_shared_authors(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return `(code_a, code_b, n_shared)` for pairs with at least `min_shared` common authors."""
    has_no_bit = F.col("bit") == 0

    def count_higher_ranked(mask: Column) -> Column:
        return F.bit_count(mask.bitwiseAND(F.col("bit") - 1))

    # A bitmask author emits a pair only if they are its `min_shared`-th common author in bit order.
    memberships = memberships.where(
        has_no_bit | (count_higher_ranked(F.col("mask")) >= min_shared - 1)
    )
    common_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    reaches_threshold = count_higher_ranked(common_mask) == min_shared - 1

    n_tiles = F.ceil(F.col("span") / _SUBREDDITS_PER_TILE)
    salted = memberships.select(
        "author",
        F.pmod(F.xxhash64("code"), n_tiles).alias("tile"),
        F.col("code").alias("code_a"),
        F.col("mask").alias("mask_a"),
        "bit",
    )
    replicated = memberships.select(
        "author",
        F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1)).alias("tile"),
        F.col("code").alias("code_b"),
        F.col("mask").alias("mask_b"),
    )
    # The join has high fan-out, so Spark must not derive the partition count from the input size.
    join_keys = ["author", "tile"]
    n_partitions = shuffle_partitions(memberships.sparkSession)
    return (
        replicated.repartition(n_partitions, *join_keys)
        .join(salted.repartition(n_partitions, *join_keys).hint("merge"), join_keys)
        .where((F.col("code_a") < F.col("code_b")) & (has_no_bit | reaches_threshold))
        .groupBy("code_a", "code_b")
        .agg(
            (F.count_if(has_no_bit) + F.max(F.bit_count(common_mask))).alias("n_shared")
        )
        .where(F.col("n_shared") >= min_shared)
    )


def _name_pairs(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    enriched = pairs
    for side in "ab":
        columns = [f"{name}_{side}" for name in ("code", "name", "size")]
        audience = audiences.select("code", "subreddit", "size").toDF(*columns)
        enriched = lookup_join(enriched, audience, f"code_{side}", keys_like=pairs)
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    return enriched.select(
        F.least("name_a", "name_b").alias("subreddit_a"),
        F.greatest("name_a", "name_b").alias("subreddit_b"),
        "n_shared",
        (F.col("n_shared") / union_size).alias("jaccard"),
    )
