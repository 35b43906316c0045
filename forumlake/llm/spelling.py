"""Map rare spelling variants in a corpus to frequent words at edit distance 1.

Matches are found by scanning sorted blocks (see `sorted_scan`). No task holds the full vocabulary:
there is one block per pair of adjacent word lengths, and oversized blocks are split. A single edit
leaves half of a word unchanged, so a block's words are grouped once by prefix and once by suffix.
A block that is still oversized is split again on the other half, without losing any pairs.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    stash_input_columns,
    extract_matches,
    restore_input_columns,
)
from forumlake.llm.sorted_scan import SortedWordLists
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.frames import shuffle_partitions, union_all
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, materialize_measured

MIN_WORD_LENGTH = 6
MAX_BLOCK_WORDS = 2_000

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_LETTERS_PER_TASK = 500_000
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return `(doc_id, word)` for each maximal run of at least `min_length` Latin-1 letters.

    Only A-Z are lowercased. Null and empty texts yield no words, and text is never truncated.
    Duplicate rows yield duplicate words. Other columns are ignored.
    """
    tokens = docs.select(
        "doc_id",
        F.explode(
            extract_matches("text", f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}")
        ).alias("run"),
    )
    return tokens.select("doc_id", _ascii_lower(F.col("run")).alias("word"))


def count_words(
    tokens: DataFrame, min_length: int = MIN_WORD_LENGTH, min_count: int = 5
) -> DataFrame:
    """Return `(word, n)` for non-null words meeting `min_length` (code points) and `min_count`."""
    counts = (
        tokens.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, *, list_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return `(word, form, root, n, n_near, form_n)` for each word in a `(word, n)` vocabulary.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's `form` is its most frequent neighbour, with ties broken by code-point order, provided
    it is at least `dominance` times as frequent; otherwise `form` and `form_n` are null. `root` is
    the canonical spelling at the end of the `form` chain, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are
    dropped, and other columns are ignored. Words may be of any length. Empty input produces empty
    output.

    Args:
        list_words: Blocks with more words are split before scanning. Does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("A form has to be more frequent than its variants")
    with prompt_shuffle_cleanup(vocabulary.sparkSession):
        valid_words = vocabulary.where(F.isnotnull("word") & (F.col("n") > 0))
        word_counts = materialize(
            valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        )
        pairs = materialize(near_pairs(word_counts, list_words))
        symmetric_pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
        top_neighbours = symmetric_pairs.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.max("other_n").alias("form_n"),
            F.min(F.struct(-F.col("other_n"), "other"))["other"].alias("form"),
        )
        is_dominant = F.col("form_n") >= F.col("n") * dominance
        word_forms = materialize(
            word_counts.join(top_neighbours, "word", "left").withColumns(
                {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
            )
        )
        roots = _resolve_roots(
            word_forms.where(F.isnotnull("form")).select("word", "form")
        )
    return word_forms.join(roots, "word", "left").select(
        *("word", "form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        "form_n",
    )


def normalize_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Add `respelled_text`, with each variant from `group_variants` replaced by its root.

    Only whole words are replaced, and `n_respelled` counts the replacements. All-caps and initial
    capitals are preserved, for A-Z only. Null text stays null, and text is never truncated.
    Duplicate texts and rows get identical results, empty input produces empty output, and other
    columns pass through regardless of name.
    """
    text = F.col("text")
    token = F.col("run")
    token_pattern = f"{_LETTER_PATTERN}++"
    text_key = F.unhex(F.md5("text"))
    root = F.col("root")
    capitalised = F.concat(
        _ascii_upper(F.left(root, F.lit(1))), F.substr(root, F.lit(2))
    )
    cased_root = F.when(token == _ascii_upper(token), _ascii_upper(root)).when(
        token.rlike("^[A-Z]"), capitalised
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        roots = materialize(
            variants.where(F.col("word") != root).select("word", "root")
        )
        tokens = docs.select(
            text_key.alias("text_key"),
            F.array_distinct(extract_matches(text, token_pattern)).alias("runs"),
        ).select("text_key", F.explode("runs").alias("run"))
        matched_tokens = lookup_join(
            tokens.withColumn("word", _ascii_lower(token)), roots, "word"
        )
        entries = F.collect_set(
            F.struct(token, cased_root.otherwise(root).alias("spelling"))
        )
        replacements = materialize(
            matched_tokens.groupBy("text_key").agg(entries.alias("fixes"))
        )

    def find_replacement_position(token: Column) -> Column:
        return F.array_position(F.col("fixes.run"), token).cast("int")

    def replace_token(separator: Column, token: Column) -> Column:
        return F.concat_ws(
            "",
            separator,
            F.coalesce(
                F.get("fixes.spelling", find_replacement_position(token) - 1), token
            ),
        )

    df = lookup_join(
        stash_input_columns(docs, text=text, text_key=text_key),
        replacements,
        "text_key",
        "left",
    )
    has_replacements = F.isnotnull("fixes")
    all_tokens = extract_matches(text, token_pattern)
    rewritten = F.array_join(
        F.zip_with(F.split(text, token_pattern), all_tokens, replace_token), ""
    )
    n_respelled = F.size(
        F.filter(all_tokens, lambda token: find_replacement_position(token) > 0)
    )
    return restore_input_columns(
        df,
        respelled_text=F.when(has_replacements, rewritten).otherwise(text),
        n_respelled=F.when(has_replacements, n_respelled).otherwise(0),
    )


def near_pairs(word_counts: DataFrame, list_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """Return unique `(word, n, other, other_n)` one edit apart in a materialized `(word, n)`."""

    def scan_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("list", "ascending"), ("word", "ascending")])
        pair_indices, _ = SortedWordLists(
            group["list"].to_numpy(), group["word"].to_pylist()
        ).near_pairs()
        columns = [
            group[name].take(indices)
            for indices in pair_indices
            for name in ("word", "n")
        ]
        return pa.table(columns, ["word", "n", "other", "other_n"])

    entries = _build_candidate_blocks(word_counts, list_words)
    n_letters = entries.agg(F.sum(F.length("word"))).first()[0] or 0
    n_tasks = max(
        n_letters // _LETTERS_PER_TASK, shuffle_partitions(word_counts.sparkSession)
    )
    # Use several groups per task to reduce skew from hash partitioning.
    grouped = entries.withColumn("group", F.pmod("list", F.lit(4 * n_tasks)))
    pairs = (
        grouped.repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(scan_group, _PAIR_SCHEMA)
    )
    return pairs.distinct()


def _ascii_lower(token: Column) -> Column:
    return F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )


def _ascii_upper(token: Column) -> Column:
    return F.translate(token, string.ascii_lowercase, string.ascii_uppercase)


def _build_candidate_blocks(word_counts: DataFrame, list_words: int) -> DataFrame:
    """Return `(list, word, n)`, where any two words one edit apart share a blocking key `list`.

    Words in a block differ only in `rest`, which has `span` or `span + 1` letters. A block with a
    span of 1 can't be split further, but its size is bounded by the alphabet.
    """
    length = F.length("word")
    entries = word_counts.select(
        "word", "n", F.explode(F.array(length - 1, length)).alias("span")
    )
    entries = entries.withColumns({"list": F.xxhash64("span"), "rest": F.col("word")})
    final_blocks = []
    while True:
        block_sizes = entries.where(F.col("span") > 1).groupBy("list").count()
        oversized_blocks, metrics = materialize_measured(
            block_sizes.where(F.col("count") > list_words).select("list"),
            n=F.count("*"),
        )
        if not metrics["n"]:
            return union_all([*final_blocks, entries]).select("list", "word", "n")
        oversized_flags = oversized_blocks.withColumn("is_long", F.lit(True))
        flagged = materialize(lookup_join(entries, oversized_flags, "list", "left"))
        final_blocks.append(flagged.where(F.isnull("is_long")))
        entries = flagged.where("is_long").select(
            "word", "n", F.inline(_split_block_entry())
        )


def _split_block_entry() -> Column:
    """Assign an entry to two sub-blocks, keyed by the first and second half of `rest`."""

    def build_sub_block(
        side: int, shared_half: Column, rest: Column, span: Column
    ) -> Column:
        block_key = F.xxhash64("list", F.lit(side), shared_half)
        return F.struct(block_key.alias("list"), rest.alias("rest"), span.alias("span"))

    length = F.length("rest")
    prefix_len = F.shiftright("span", 1)
    suffix_len = F.col("span") - prefix_len
    return F.array(
        build_sub_block(
            0,
            F.left("rest", prefix_len),
            F.right("rest", length - prefix_len),
            suffix_len,
        ),
        build_sub_block(
            1,
            F.right("rest", suffix_len),
            F.left("rest", length - suffix_len),
            prefix_len,
        ),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve `(word, form)` to `(word, root)` by pointer jumping.

    Counts strictly increase along each chain, so there are no cycles.
    """
    roots = forms.toDF("word", "root")
    while True:
        next_hops = lookup_join(roots, roots.toDF("root", "further"), "root", "left")
        next_hops, metrics = materialize_measured(next_hops, n_moved=F.count("further"))
        if not metrics["n_moved"]:
            return roots
        roots = next_hops.select("word", F.coalesce("further", "root").alias("root"))
