"""Sample a corpus to match target token shares for source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of levels. Iterative proportional fitting
then scales the cells' sampling rates to each marginal in turn until they converge. Rates are capped
at 1, and other cells compensate for the capped ones (truncated raking, following Deville and
Särndal, 1992). Cells are never collected to the driver, so there can be any number of them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    stash_input_columns,
    with_columns_evaluated_once,
    restore_input_columns,
    split_words,
    text_or_empty,
)
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, materialize_measured

# Weights by level, or an exponent applied to each level's token count to derive its weight.
Target = Mapping[str | int | None, float] | float

_LOG = logging.getLogger(__name__)
_MOST_BROADCAST_CELLS = 100_000
_MIN_TOPIC_WORD_LENGTH = 7
_TOPIC_BITS = 2


def with_topics(docs: DataFrame) -> DataFrame:
    """Add `n_tokens` (the word count) and a `topic` from 0 to 3, for corpora without topic labels.

    The topic is a two-bit SimHash (random hyperplane hash) of the text's long words, so texts with
    similar vocabulary tend to share a topic. Null texts and texts without long words get topic 0.
    Texts are never truncated, duplicates get the same topic, and empty input gives empty output.
    """
    df = with_columns_evaluated_once(
        stash_input_columns(docs, text=text_or_empty()), words=split_words("text")
    )
    long_words = F.filter(
        "words", lambda word: F.octet_length(word) >= _MIN_TOPIC_WORD_LENGTH
    )
    df = with_columns_evaluated_once(
        df, hashes=F.transform(long_words, lambda word: F.hash(word))
    )

    def compute_simhash_bit(mask: int) -> Column:
        n_set_bits = F.size(
            F.filter("hashes", lambda word_hash: word_hash.bitwiseAND(mask) != 0)
        )
        return F.when(n_set_bits > F.size("hashes") / 2, mask).otherwise(0)

    df = with_columns_evaluated_once(
        df, topic=sum(compute_simhash_bit(1 << n) for n in range(_TOPIC_BITS))
    )
    return restore_input_columns(df, "topic", n_tokens=F.size("words").cast("long"))


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float = 0.5,
    *,
    tokens: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add each document's calibrated sampling `probability` and a `selected` flag.

    Sampling hashes the seed, `doc_id` and `text`, so it is deterministic across reruns and task
    retries, and duplicate rows are selected together. Null is treated as its own level. Null or
    negative token counts are treated as 0. Infeasible targets are approximated, with a warning.
    Empty input gives empty output. Texts of any length and columns of any name are preserved.

    Args:
        targets: Maps each column to balance to its weights by level (unlisted levels get 0), or to
            an exponent for the levels' token counts: 1 keeps their shares and 0 makes them uniform.
        fraction: The expected fraction of all tokens to include in the sample.
        tokens: The name of the column holding each document's token count.
        tolerance: Fitting stops once no probability's relative change in a sweep exceeds this.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("Give at least one target, and a share above 0 and at most 1")
    levels = [
        F.col(name).cast("string").alias(f"level_{n}") for n, name in enumerate(targets)
    ]
    df = stash_input_columns(
        docs,
        cell=F.struct(*levels),
        tokens=F.greatest(F.col(tokens), F.lit(0)),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
        / 2.0**53,
    )
    cells = df.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    rates = _rake(cells, list(targets.values()), fraction, tolerance, max_sweeps)
    df = lookup_join(df, rates, "cell")
    return restore_input_columns(
        df, "probability", selected=F.col("draw") < F.col("probability")
    )


def _rake(
    cells: DataFrame,
    targets: list[Target],
    fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit sampling rates to the `(cell, tokens)` rows and return `(cell, probability)`."""
    cells, metrics = materialize_measured(cells, n=F.count("*"), tokens=F.sum("tokens"))
    token_budget = fraction * float(metrics["tokens"] or 0)
    can_broadcast = metrics["n"] <= _MOST_BROADCAST_CELLS
    probability = F.least("rate", F.lit(1.0))

    def compute_marginal(df: DataFrame, n: int, agg_expr: Column) -> DataFrame:
        # A small cell table fits in one partition, where it can be aggregated without a shuffle.
        df = df.coalesce(1) if can_broadcast else df
        return df.groupBy(_level_key(n).alias("level")).agg(agg_expr.alias("value"))

    def join_marginal(df: DataFrame, n: int, marginal: DataFrame) -> DataFrame:
        df = df.withColumn("level", _level_key(n))
        if can_broadcast:
            return df.join(F.broadcast(marginal), "level").drop("level")
        return lookup_join(df, materialize(marginal), "level").drop("level")

    fitted = cells.withColumn("rate", F.lit(float(fraction)))
    for n, target in enumerate(targets):
        weights = compute_marginal(cells, n, F.sum("tokens")).withColumn(
            "value", _level_weight(target)
        )
        share = F.try_divide("value", weights.agg(F.sum("value")).scalar())
        fitted = join_marginal(
            fitted, n, weights.withColumn("value", F.zeroifnull(share) * token_budget)
        )
        fitted = fitted.withColumnRenamed("value", f"goal_{n}")
    fitted = materialize(fitted.coalesce(metrics["n"] // _MOST_BROADCAST_CELLS + 1))

    for _ in range(max_sweeps):
        fitted = fitted.withColumns({"before": probability, "miss": F.lit(0.0)})
        for n in range(len(targets)):
            factor = F.try_divide(
                F.max(f"goal_{n}"), F.sum(F.col("tokens") * probability)
            )
            updates = {
                "rate": F.col("rate") * F.coalesce("value", F.lit(1.0)),
                "miss": F.greatest("miss", F.abs(F.col("value") - 1)),
            }
            fitted = (
                join_marginal(fitted, n, compute_marginal(fitted, n, factor))
                .withColumns(updates)
                .drop("value")
            )
        relative_change = F.abs(F.try_divide(probability, "before") - 1)
        fitted, metrics = materialize_measured(
            fitted, change=F.max(relative_change), miss=F.max("miss")
        )
        if (metrics["change"] or 0) <= tolerance:
            break
    if (metrics.get("miss") or 0) > 10 * tolerance:
        _LOG.warning("The mix misses a target by %.1f%%", 100 * metrics["miss"])
    # Round to remove floating-point differences caused by summation order.
    return fitted.select("cell", F.round(probability, 10).alias("probability"))


def _level_key(n: int) -> Column:
    """Wrap a cell's level in a struct to make it a null-safe join key."""
    return F.struct(F.col(f"cell.level_{n}").alias("name"))


def _level_weight(target: Target) -> Column:
    """Return the weight of a `level` whose token count is in `value`, or 0 if it has no tokens."""
    if not isinstance(target, Mapping):
        weight = F.pow("value", float(target))
    elif min(target.values(), default=0) < 0:
        raise ValueError("Weights can't be negative")
    else:
        level_weights = {
            str(level): float(value)
            for level, value in target.items()
            if level is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(level_weights)), F.lit(list(level_weights.values()))
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), "level.name"
        )
        weight = F.when(
            F.col("level.name").isNull(), float(target.get(None, 0))
        ).otherwise(mapped_weight)
    return F.when(F.col("value") > 0, F.zeroifnull(weight)).otherwise(0.0)
