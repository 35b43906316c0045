"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forumlake.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from forumlake.llm.columns import WHITE_SPACE
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import row_counts, make_df, get_executed_plan

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
PARAMETRIZE_SHARED_LINE_LIMIT = pytest.mark.parametrize("most_shared_lines", [0, 1_000])


def brute_force(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(WHITE_SPACE) and site is not None:
                sites_by_line[line.strip(WHITE_SPACE)].add(site)
    cleaned_rows = Counter()
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        cleaned_rows[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return cleaned_rows


@PARAMETRIZE_SHARED_LINE_LIMIT
def test_matches_brute_force_on_edge_cases_and_skewed_data(
    spark, no_broadcast, most_shared_lines
):
    rng = random.Random(3)
    lines = [
        *(f"line {n}" for n in range(150)),
        *["menu"] * 80,
        " menu\r",
        "Menu",
        "",
        " \t",
    ]
    sites = [*"abcdefg", "", None, *["hot"] * 5]
    rows = [
        (
            rng.choice([n, n, n // 9, None]),
            "\n".join(rng.choices(lines, k=5)),
            rng.choice(sites),
        )
        for n in range(200)
    ]
    rows += [
        (500 + n, text, site)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for site in "abcd"
    ]
    rows += [(900, "\n".join(f"own {n}\nmenu" for n in range(30_000)), "a"), *rows[:20]]
    docs_df = with_extra_columns(
        make_df(spark, rows, SOURCE_DOCS_SCHEMA), "line", "cut", "site", "n_lines"
    )
    docs_df = docs_df.withColumn("lines", F.array(F.lit("not the text")))
    result_df = remove_boilerplate(
        docs_df, min_sites=4, most_shared_lines=most_shared_lines
    )
    assert ("Exchange" in get_executed_plan(result_df)) == (most_shared_lines == 0)
    assert row_counts(
        result_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == brute_force(rows, 4)
    assert set(result_df.columns) == {*docs_df.columns, "n_removed_lines"}


@PARAMETRIZE_SHARED_LINE_LIMIT
def test_keep_first_preserves_first_occurrence_and_single_site_lines(
    spark, most_shared_lines
):
    rows = [(n, f"ours\nshared\nown {n}", "a") for n in (3, 4, 5)] + [
        (None, "shared", "b")
    ]
    result_df = remove_boilerplate(
        make_df(spark, rows, SOURCE_DOCS_SCHEMA),
        min_sites=2,
        keep_first=True,
        most_shared_lines=most_shared_lines,
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        3: "ours\nshared\nown 3",
        4: "ours\nown 4",
        5: "ours\nown 5",
        None: "",
    }


def test_uses_exact_counts_near_threshold(spark):
    site_counts_df = make_df(
        spark, [(n,) for n in (5, *range(1990, 2010), 9000)], "line long"
    )
    lines_df = site_counts_df.select(
        "line", F.explode(F.sequence(F.lit(1), "line")).alias("n")
    )
    result_df = find_boilerplate_lines(
        lines_df.withColumn("site", F.xxhash64("line", "n")), 2000
    )
    assert row_counts(result_df.where("is_exact"), "line", "n_sites") == {
        (n, n): 1 for n in range(2000, 2010)
    }
    assert row_counts(result_df.where("NOT is_exact"), "line") == {9000: 1}


def test_empty_input_returns_empty_output(spark):
    assert remove_boilerplate(
        make_df(spark, [], SOURCE_DOCS_SCHEMA), keep_first=True
    ).isEmpty()
