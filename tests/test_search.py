from __future__ import annotations

import random
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumlake.functions.stemmer import stem
from forumlake.plans.plain_sql import load_reference_sql
from forumlake.plans.search.jobs import search_text
from forumlake.search import saved
from forumlake.search.analysis import english_stop_words, scan_for_terms
from forumlake.search.index import SearchIndex
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.coverage import StaleIndexError
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, POSTING
from tests.support import (
    assert_rows,
    row_counts,
    comment,
    make_comments_df,
    connect_duckdb,
    get_executed_plan,
    settings,
    stop_at_commit,
)

STOP_WORDS = ["the", "were"]
TEXTS = {
    "a": "Cats were running",
    "b": "the cat runs",
    "c": "GARDEN-gate cat",
    "d": "mygarden",
    "e": None,
}


def make_comments_with_text(spark, texts: dict):
    return make_comments_df(
        spark, *[comment(id, text=text) for id, text in texts.items()]
    )


@pytest.fixture
def index(spark, warehouse) -> SearchIndex:
    stored_df = warehouse.replace(COMMENT, make_comments_with_text(spark, TEXTS))
    return SearchIndex.build(stored_df, STOP_WORDS, warehouse)


def test_index_search_matches_full_scan(index, warehouse):
    comments = warehouse.read(COMMENT)
    expected = {
        "gardens": "c",
        " RUN the cats ": "ab",
        "cat zebra": "",
        "the": "",
        "": "",
    }
    for terms, ids in expected.items():
        assert_rows(SearchIndex(warehouse).search(terms, comments).select("id"), ids)
        assert_rows(scan_for_terms(comments, terms, STOP_WORDS).select("id"), ids)


def test_lookup_reads_one_shard_and_index_files_are_sorted(
    spark, data_dir, warehouse, tmp_path
):
    comments = Snapshot(spark, data_dir).comments
    index = SearchIndex.build(comments, [], warehouse, shards=50)
    assert (
        len({Path(file).parent for file in index.matching_ids("gardens").inputFiles()})
        == 1
    )
    for file in tmp_path.rglob("*.parquet"):
        lexemes = pq.ParquetFile(file).read()["lexeme"].to_pylist()
        assert lexemes == sorted(lexemes)

    hit_counts = row_counts(index.search("the", comments))
    assert len(hit_counts) > 1_000
    assert hit_counts == row_counts(scan_for_terms(comments, "the", []))


def test_posting_lists_are_written_without_sorting_individual_postings(
    spark, warehouse
):
    lengths = {"one": 1, "cat": 127, "dog": 128, "elk": 129, "fox": 256, "gnu": 300}
    expected = [
        (word, str(n)) for word, length in lengths.items() for n in range(length)
    ]
    texts = {
        str(n): " ".join(word for word in lengths if n < lengths[word])
        for n in range(301)
    }
    with patch.object(warehouse, "replace", wraps=warehouse.replace) as replace:
        index = SearchIndex.build(
            make_comments_with_text(spark, texts).coalesce(1), [], warehouse
        )
    assert_rows(index.postings(), expected)
    plan = get_executed_plan(replace.call_args.args[1])
    assert plan.count("Sort [") == 1
    assert plan.index("BroadcastHashJoin") < plan.index("Sort [")


def test_search_job_finds_frequent_term_without_buffering_postings(spark, tmp_path):
    texts = {str(n): "Gardening" if n % 3 else "mygarden" for n in range(3_000)}
    make_comments_with_text(spark, texts).coalesce(1).write.parquet(
        f"{tmp_path}/forum_comments.parquet"
    )
    pq.write_table(pa.table({"word": STOP_WORDS}), tmp_path / "stop_words.parquet")
    with patch.object(
        Warehouse, "replace", autospec=True, side_effect=Warehouse.replace
    ) as replace:
        hits_df = search_text(spark, str(tmp_path))
    assert_rows(hits_df.select("id"), [str(n) for n in range(3_000) if n % 3])
    assert get_executed_plan(replace.call_args.args[2]).count("Sort [") == 1


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_large_result_is_partitioned_without_sort_or_broadcast(
    spark, warehouse, broadcast_bytes
):
    texts = {str(n): "cats" if n % 3 else "dogs" for n in range(3_000)}
    comments = warehouse.replace(COMMENT, make_comments_with_text(spark, texts))
    index = SearchIndex.build(comments, [], warehouse)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}),
        patch("forumlake.search.index._IDS_PER_TASK", 100),
    ):
        hits_df = index.search("cat", comments)
        plan = get_executed_plan(hits_df)
        assert "Sort" not in plan
        assert "Broadcast" not in plan
        assert hits_df.rdd.getNumPartitions() >= 2_000 / 100
        assert row_counts(hits_df) == row_counts(comments.where("text = 'cats'"))


@pytest.mark.parametrize("n_hits", [3, 1_200])
def test_search_skips_comment_files_without_hits(spark, warehouse, tmp_path, n_hits):
    warehouse.replace(
        COMMENT,
        make_comments_with_text(spark, {f"{n}x": "dogs" for n in range(n_hits)}),
    )
    files_without_hits = list(tmp_path.rglob("*.parquet"))
    warehouse.append(
        COMMENT, make_comments_with_text(spark, {str(n): "cats" for n in range(n_hits)})
    )
    index = SearchIndex.build(warehouse.read(COMMENT), [], warehouse)
    # Corrupt these files so that the search fails if it reads any of them.
    for file in files_without_hits:
        file.write_bytes(b"?" * file.stat().st_size)
    assert_rows(index.search("cat").select("text"), ["cats"] * n_hits)


def test_new_comments_are_searchable_immediately_and_indexed_incrementally(
    spark, index, warehouse
):
    warehouse.append(COMMENT, make_comments_with_text(spark, {"f": "the ponies' cats"}))
    assert_rows(index.search("cat").select("id"), "abcf")
    assert_rows(index.update(), [("poni", "f"), ("cat", "f")])
    assert index.update().isEmpty()
    updated_postings = row_counts(index.postings())
    rebuilt_index = SearchIndex.build(warehouse.read(COMMENT), STOP_WORDS, warehouse)
    assert row_counts(rebuilt_index.postings()) == updated_postings


def test_interrupted_update_does_not_duplicate_postings(spark, index, warehouse):
    warehouse.append(COMMENT, make_comments_with_text(spark, {"f": "ponies trot"}))
    with stop_at_commit(POSTING):
        index.update()
    assert_rows(index.search("pony").select("id"), "f")
    assert_rows(index.update(), [("poni", "f"), ("trot", "f")])
    assert set(row_counts(index.postings()).values()) == {1}


def test_update_raises_if_source_table_was_rewritten(index, warehouse):
    warehouse.replace(COMMENT, warehouse.read(COMMENT))
    with pytest.raises(StaleIndexError):
        index.update()


def test_truncate_and_drop_cascade_to_index(index, warehouse):
    warehouse.truncate(COMMENT)
    assert index.postings().isEmpty()
    assert index.update().isEmpty()
    warehouse.drop(COMMENT)
    assert not warehouse.tables()


def test_saved_search_results_match_with_and_without_broadcast(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    inputs = (snapshot.comments, snapshot.read("saved_searches"), snapshot.stop_words())
    broadcast_matches_df = saved.match_searches(*inputs)
    assert get_executed_plan(broadcast_matches_df).count("ArrowEvalPython") == 1
    assert row_counts(
        saved.match_searches(*inputs, most_broadcast_bytes=0)
    ) == row_counts(broadcast_matches_df)


def test_built_in_stop_words_match_sample_data(spark, data_dir):
    assert sorted(english_stop_words()) == Snapshot(spark, data_dir).stop_words()


def test_stemmer_matches_reference_sql(data_dir):
    rng = random.Random(1)
    prefixes = [
        "".join(rng.choices("aeiouybcdlnrstwxé", k=rng.randrange(7)))
        for _ in range(120)
    ]
    suffixes = """
        e l ll y ss us eed at bl iz tt tional ency ancy ably ently izer ization ational ation ator
        alism ality ally fulness ously ousness iveness ivity bility bly logy ogy fully lessly alize
        icate icity ical ful ness ative al ance ence er ic able ible ant ement ment ent ism ate ity
        ous ive ize sion nion
    """.split()
    parts = product(
        [*prefixes, "gener", "commun"], ["", *suffixes], ["", "s", "ies", "ed", "ingly"]
    )
    words = set(map("".join, parts))

    connection = connect_duckdb(data_dir)
    connection.from_arrow(pa.table({"text": list(words)})).create_view("forum_comments")
    expected = dict(connection.sql(load_reference_sql("word_stems")).fetchall())
    assert len(expected) > 30_000
    assert {word: stem(word) for word in expected} == expected
