"""Test spelling variant detection against brute force. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.llm import spelling
from forumlake.llm.sorted_scan import SortedWordLists
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_extra_columns
from tests.support import assert_rows, row_counts, make_df

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def reference_variants(
    counts: dict[str, int], neighbours: dict[str, list[str]]
) -> list[tuple]:
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best is not None and counts[best] >= 5 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return (
            word if preferred_forms[word] is None else find_root(preferred_forms[word])
        )

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in preferred_forms.items()
    ]


def brute_force(counts: dict[str, int]) -> list[tuple]:
    return reference_variants(
        counts, {a: [b for b in counts if is_one_edit_apart(a, b)] for a in counts}
    )


def reference_runs(text: str | None) -> list[str]:
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.tuples(st.integers(0, 1), st.text("ab\x00é😀", max_size=5)), max_size=60)
)
def test_scan_finds_exactly_the_pairs_one_edit_apart_in_each_list(entries):
    entries = sorted(entries)
    word_lists = SortedWordLists(
        np.array([n for n, _ in entries]), [word for _, word in entries]
    )
    expected = [
        [a, b]
        for a, b in combinations(range(len(entries)), 2)
        if entries[a][0] == entries[b][0]
        and is_one_edit_apart(entries[a][1], entries[b][1])
    ]
    assert sorted(word_lists.near_pairs()[0].T.tolist()) == expected


def test_scan_skips_ranges_and_does_not_recompute_shared_prefixes():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcdef", k=8)) for _ in range(3_000)})
    _, n_rows = SortedWordLists(np.zeros(len(words)), words).near_pairs()
    # Without skipping, each pair of words would cost at least one row.
    assert n_rows < len(words) ** 2 / 2 / 5
    _, n_rows_with_prefix = SortedWordLists(
        np.zeros(len(words)), ["x" * 50 + w for w in words]
    ).near_pairs()
    assert n_rows_with_prefix == n_rows


@pytest.mark.parametrize("list_words", [8, spelling.MAX_BLOCK_WORDS])
def test_variants_match_brute_force_regardless_of_block_size(
    spark, no_broadcast, list_words
):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(500)}
    words |= {f"shared{''.join(middle)}ending" for middle in product("xyz", repeat=3)}
    counts = {word: rng.choice([1, 1, 5, 25, 125, 625]) for word in sorted(words)}
    actual = spelling.group_variants(
        make_df(spark, counts.items(), WORD_COUNTS_SCHEMA), list_words=list_words
    )
    assert_rows(actual, brute_force(counts))


def test_words_with_shared_prefix_are_split_into_blocks_within_size_limit(spark):
    words = [
        ("samebeginning" + "".join(suffix), 1) for suffix in product("abcd", repeat=5)
    ]
    entries = spelling._build_candidate_blocks(
        make_df(spark, words, WORD_COUNTS_SCHEMA), 40
    )
    assert max(row_counts(entries, "list").values()) <= 40


def test_group_variants_handles_chains_ties_and_edge_case_rows(spark):
    chain_rows = [("chain" + "s" * n, 5**n) for n in range(12)]
    tied_rows = [("tiedb", 50), ("tieda", 50), ("tied", 4), ("tied", 6), ("tiedé", 11)]
    long_rows = [("ab" * 3_000, 5), ("ab" * 1_500 + "b" + "ab" * 1_499, 1)]
    rows = [
        *chain_rows,
        *tied_rows,
        *long_rows,
        (None, 9),
        ("uncounted", None),
        ("unseen", 0),
    ]
    vocabulary = with_extra_columns(
        make_df(spark, rows, WORD_COUNTS_SCHEMA), "form", "root", "list", "rest"
    )
    expected = brute_force(dict([*chain_rows, *tied_rows, *long_rows]) | {"tied": 10})
    assert ("tied", "tieda", "tieda", 10, 3, 50) in expected
    assert_rows(spelling.group_variants(vocabulary), expected)


def test_counts_words_across_full_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS Écoliers écoliers a×b÷cd straßenbahn1x",
        "Repeated " * 50_000,
    ]
    docs = with_extra_columns(make_docs_df(spark, texts * 2), "word", "run", "n")
    counts = Counter(
        token for text in texts * 2 for token in reference_runs(text) if len(token) >= 6
    )
    assert counts["Écoliers"] == 4
    assert_rows(
        spelling.count_words(spelling.extract_words(docs), min_count=2), counts.items()
    )
    assert_rows(
        spelling.count_words(spelling.extract_words(docs)), [("repeated", 100_000)]
    )


def test_empty_input_has_no_variants_and_invalid_dominance_raises(spark):
    vocabulary = spelling.count_words(spelling.extract_words(make_docs_df(spark, [])))
    assert spelling.group_variants(vocabulary).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(vocabulary, dominance=1)


def test_normalize_spelling_matches_whole_word_regex_substitution(spark, no_broadcast):
    roots = {
        "gardn": "garden",
        "garden": "garden",
        "cafés": "cafées",
        "ölung": "ölungs",
    }

    def correct_word(match: re.Match) -> str:
        token = match[0].encode()
        word = token.lower().decode()
        if roots.get(word, word) == word:
            return match[0]
        root = roots[word].encode()
        capitalised = root.capitalize() if token[:1].isupper() else root
        return (root.upper() if token == token.upper() else capitalised).decode()

    texts = [*EDGE_CASE_TEXTS, *["gardn"] * 50, "GARDN, Gardn;gArdn 😀 gardns GarDen\n"]
    texts += ["2cafés_Cafés CAFÉS ölung Ölung", "gardn " * 20_000]
    docs = with_extra_columns(
        make_docs_df(spark, texts), "fixes", "run", "root", "text_key"
    )
    result = spelling.normalize_spelling(
        docs, make_df(spark, roots.items(), "word string, root string")
    )
    word_pattern = re.compile("[A-Za-zÀ-ÿ]+")
    expected = [
        (
            n,
            t and word_pattern.sub(correct_word, t),
            sum(correct_word(m) != m[0] for m in word_pattern.finditer(t or "")),
        )
        for n, t in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", "respelled_text", "n_respelled"), expected)
    assert result.columns == [*docs.columns, "respelled_text", "n_respelled"]
