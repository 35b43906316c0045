"""Test each pipeline stage's output and its handling of edge-case rows and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from forumlake.llm.jobs import SCHEMAS, load_default_tokenizer, read_table
from forumlake.session import map_concurrently
from forumlake.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_full_docs_df,
    random_text,
    with_extra_columns,
)
from tests.llm.test_bpe import to_tiktoken_encoding
from tests.support import row_counts, append_parquet_file

NOTICE = "all rights reserved"
CLEAN_IDS = range(60)
SHORT, JUNK, NEAR_COPY = 100, 101, 102
SYNDICATED_IDS = range(110, 116)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {n: f"{random_text(n, 120)}\n{NOTICE}" for n in CLEAN_IDS}
    texts |= {SHORT: "too short", JUNK: random_text(JUNK, 400).replace(" ", " | ")}
    texts |= {
        NEAR_COPY: f"{random_text(7, 120)} indeed",
        **dict.fromkeys(SYNDICATED_IDS, random_text(110)),
    }
    rows = [
        (n, text, "en" if n % 3 else "de", f"site{n % 6}") for n, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    make_full_docs_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    append_parquet_file(
        path / "labels.parquet", [(n, 1, 0) for n in CLEAN_IDS[::2]], SCHEMAS["labels"]
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    def run_stages() -> list[dict]:
        docs = read_table(spark, folder, "documents")
        stage_outputs = []
        for _, stage in STAGES:
            assert docs.dtypes == read_table(spark, folder, "documents").dtypes
            docs = materialize(stage(spark, docs, folder))
            stage_outputs.append(collect_by_id(docs))
        return stage_outputs

    runners = [
        run_stages,
        lambda: collect_by_id(corpus_pipeline.run_pipeline(spark, folder)),
    ]
    stage_outputs, pipeline_output = map_concurrently(spark, lambda run: run(), runners)
    filtered, cleaned, deduplicated, sampled, encoded = stage_outputs

    assert set(filtered) == {*CLEAN_IDS, NEAR_COPY, *SYNDICATED_IDS}
    assert set(cleaned) == {*CLEAN_IDS, NEAR_COPY, SYNDICATED_IDS[0]}
    assert [n for n, row in cleaned.items() if NOTICE in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert set(deduplicated) == {*CLEAN_IDS, SYNDICATED_IDS[0]}
    assert sampled.items() <= deduplicated.items()
    assert 20 <= len(sampled) <= 41

    encoding = to_tiktoken_encoding(load_default_tokenizer())
    expected = {
        n: (encoding.encode_ordinary(row.text), True) for n, row in sampled.items()
    }
    assert {
        n: (row.token_ids, row.round_trips) for n, row in encoded.items()
    } == expected
    assert pipeline_output == encoded


def test_every_stage_handles_nulls_duplicates_and_column_name_collisions(spark, folder):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, random_text(1), "en", "a")] * 2 + [
        (None, random_text(2, 2000), None, "a"),
        (None,) * 4,
    ]
    docs = with_extra_columns(
        make_full_docs_df(spark, rows), "kept", "selected", "topic", "coded", "cut"
    )
    results = map_concurrently(
        spark, lambda stage: materialize(stage[1](spark, docs, folder)), STAGES
    )
    filtered, cleaned, deduplicated, sampled, encoded = results

    input_id_counts = Counter(row[0] for row in rows)
    assert all(tuple(result.columns) == COLUMNS for result in results[:-1])
    assert row_counts(filtered, "doc_id") == {50: 2, None: 1}
    assert row_counts(cleaned) == row_counts(docs, *COLUMNS)
    assert row_counts(deduplicated, "doc_id") == input_id_counts - Counter([50])
    assert row_counts(sampled) <= row_counts(cleaned)
    assert row_counts(encoded.where("round_trips"), "doc_id") == input_id_counts


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = make_full_docs_df(spark, [])
    assert all(
        map_concurrently(
            spark, lambda stage: stage[1](spark, empty_df, folder).isEmpty(), STAGES
        )
    )
