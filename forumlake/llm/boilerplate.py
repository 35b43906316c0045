"""Remove boilerplate lines that appear on many sites, such as menus, notices and licences.

Each line's distinct site count is first estimated with a HyperLogLog sketch, which stays small
however often the line occurs. Exact counts are computed only for lines whose estimate is within the
error margin of the threshold. Lines are shuffled as 64-bit hashes.

There are far fewer boilerplate lines than documents. Up to a configurable limit, they are sent to
every task and removed map-side. Above it, documents are joined with the line positions to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    WHITE_SPACE,
    stash_input_columns,
    with_columns_evaluated_once,
    restore_input_columns,
    row_key,
)
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.frames import array_literal
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, temporary_folder

_MARGIN_STANDARD_ERRORS = 6
_HASHES_PER_SLOT = 8


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    sketch_bits: int = 10,
    most_shared_lines: int = 200_000,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `text`.

    Lines are split on LF and compared after trimming ASCII whitespace. Blank lines are always kept,
    and retained lines are not modified. Adds `n_lines` and `n_removed_lines`.

    Documents with a null site don't count towards `min_sites`, but are still cleaned. Duplicate
    rows don't increase the site count. A null text stays null and has zero lines. A text with every
    line removed becomes empty. Texts may be of any length. Empty input gives an empty result, and
    other columns pass through regardless of their names.

    Args:
        site: The column that identifies a document's site.
        keep_first: Keep each line in the document with the lowest `doc_id` that contains it, so
            that one copy of a widely duplicated article is retained.
        sketch_bits: The base-2 logarithm of the maximum number of registers in a sketch.
        most_shared_lines: The maximum number of boilerplate lines to send to every task before
            falling back to a join. Doesn't affect the result.
    """
    spark, text = docs.sparkSession, F.col("text")
    df = stash_input_columns(docs, row_key=row_key(), text=text)
    with prompt_shuffle_cleanup(spark), temporary_folder(spark, "lines") as temp_dir:
        lines = materialize(_hash_lines(docs, site), f"{temp_dir}/lines")
        boilerplate = materialize(
            find_boilerplate_lines(lines, min_sites, sketch_bits).select("line")
        )
        if keep_first:
            matches = lookup_join(lines, boilerplate, "line", "left_semi")
            boilerplate = materialize(
                matches.groupBy("line").agg(F.min("row_key").alias("first_row"))
            )
        if boilerplate.count() <= most_shared_lines:
            df = _mark_boilerplate_map_side(df, boilerplate)
        else:
            df = _mark_boilerplate_by_join(df, lines, boilerplate)

    n_removed = F.zeroifnull(F.array_size("cut"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "cut"
    )
    cleaned_text = F.array_join(
        F.transform(kept_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return restore_input_columns(
        df,
        text=F.when(n_removed == 0, text).otherwise(cleaned_text),
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_removed_lines=n_removed.cast("long"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return `(line, n_sites, is_exact)` for lines that appear on at least `min_sites` sites.

    The input has `(line, site)` rows, where sites are 64-bit hashes. A line can be misclassified
    only if its estimate is off by at least six standard errors.
    """
    lines = lines.select("line", "site").dropna()
    error_margin = 1 + min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (
        sketch_bits / 2
    )
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = materialize(
        lines.groupBy("line")
        .agg(approx_site_count.alias("n_sites"))
        .where(F.col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + error_margin
    exact_counts = (
        lookup_join(
            lines, estimates.where(~is_above_margin).select("line"), "line", "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .where(F.col("n_sites") >= min_sites)
    )
    return (
        estimates.where(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _mark_boilerplate_map_side(df: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Add each text's `lines` and the line indices to remove (`cut`), without a shuffle."""
    keep_first = "first_row" in boilerplate.columns
    exemption_hash = (
        F.xxhash64("line", F.xxhash64("first_row"))
        if keep_first
        else F.lit(None).cast("long")
    )
    exemption_by_line = dict(boilerplate.select("line", exemption_hash).collect())
    exemption_hashes = list(exemption_by_line.values()) if keep_first else []

    def get_index_to_remove(line_hash: Column, index: Column) -> Column:
        is_exempt = _is_in_hash_table(exemption_hashes, F.xxhash64(line_hash, "owner"))
        return F.when(
            _is_in_hash_table(list(exemption_by_line), line_hash) & ~is_exempt, index
        )

    df = with_columns_evaluated_once(
        df, lines=F.split("text", "\n"), owner=F.xxhash64("row_key")
    )
    line_hashes = F.transform("lines", lambda line: F.xxhash64(_trim_line(line)))
    return with_columns_evaluated_once(
        df, cut=F.array_compact(F.transform(line_hashes, get_index_to_remove))
    )


def _mark_boilerplate_by_join(
    df: DataFrame, lines: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    matches = lookup_join(lines.drop("site"), boilerplate, "line")
    if "first_row" in boilerplate.columns:
        matches = matches.where(F.col("row_key") != F.col("first_row"))
    removals = materialize(
        matches.groupBy("row_key").agg(F.collect_set("place").alias("cut"))
    )
    return with_columns_evaluated_once(
        lookup_join(df, removals, "row_key", "left"), lines=F.split("text", "\n")
    )


def _is_in_hash_table(hashes: list[int], value: Column) -> Column:
    """Check whether `value` is in `hashes`, using a hash table built as an array literal."""
    slots = [[] for _ in range(len(hashes) // _HASHES_PER_SLOT + 1)]
    for hash_value in hashes:
        slots[hash_value % len(slots)].append(hash_value)
    slot = array_literal(slots, "array<long>")[F.pmod(value, F.lit(len(slots)))]
    return F.array_contains(slot, value)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    keyed_docs = docs.select(
        row_key().alias("row_key"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        "text",
    )
    lines = keyed_docs.select(
        "row_key", "site", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed_line = _trim_line(F.col("line"))
    return lines.where(trimmed_line != "").withColumn("line", F.xxhash64(trimmed_line))
