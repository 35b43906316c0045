"""Tests the built-in jobs on sample data against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from forumlake.llm import jobs
from forumlake.llm.plain_sql import load_reference_sql
from tests.llm.test_bpe import to_tiktoken_encoding
from tests.llm.test_personal_data import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_quality_rules import METRIC_COLUMNS, reference_metrics
from tests.support import arrow_table, assert_same_table

JOBS = (
    jobs.shingle_components,
    jobs.texts_without_boilerplate,
    jobs.token_digests,
    jobs.quality_verdicts,
    jobs.personal_data_report,
    jobs.source_mix,
    jobs.quality_scores,
    jobs.toxicity_scores,
)
CLASSIFIERS = {
    jobs.quality_scores: ("quality", 5, 0, 0.3),
    jobs.toxicity_scores: ("toxic", 3, 1, 0.7),
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def rows_by_id(table) -> dict[int, dict]:
    rows = {row["doc_id"]: row for row in table.to_pylist()}
    assert len(rows) == len(table)
    return rows


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the jobs concurrently, since a single job leaves most cores idle on small data."""
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(lambda job: job(spark, data_dir).toArrow(), JOBS)
        return dict(zip(JOBS, tables, strict=True))


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    documents = rows_by_id(pq.read_table(f"{data_dir}/documents.parquet"))
    return {doc_id: row["text"] or "" for doc_id, row in documents.items()}


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, dict]:
    return rows_by_id(pq.read_table(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize(
    "job", [jobs.shingle_components, jobs.texts_without_boilerplate]
)
def test_job_matches_reference_sql(results, data_dir, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_table(
        results[job], connection.sql(load_reference_sql(job.__name__)).to_arrow_table()
    )


def test_token_digests_match_tiktoken(results, texts):
    actual = rows_by_id(results[jobs.token_digests])
    encoding = to_tiktoken_encoding(jobs.load_default_tokenizer())
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text)
        expected = [
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text),
        ]
        assert list(actual[doc_id].values()) == expected


def test_quality_verdicts_match_reference_metrics_and_labels(results, texts, labels):
    actual = rows_by_id(results[jobs.quality_verdicts])
    for doc_id, text in texts.items():
        assert tuple(
            actual[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
    for doc_id, label in labels.items():
        assert actual[doc_id]["kept"] == (
            label["quality"] == 1 and not actual[doc_id]["base_failed"]
        )


def test_personal_data_report_includes_all_entities_and_term_spans(results, texts):
    actual = rows_by_id(results[jobs.personal_data_report])
    for doc_id, text in texts.items():
        spans, row = reference_spans(text), actual[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(entity_type for entity_type, _, _ in spans)
        assert all(
            row[f"n_{entity_type}"] == counts[entity_type]
            for entity_type in REFERENCE_PATTERNS
        )
        assert row["base_sha256"] == digest(",".join(serialized_spans))
        assert [
            span for span in row["spans"].split(",") if span and "term" not in span
        ] == serialized_spans
        assert spans or not row["spans"]
    assert any("term:" in row["spans"] for row in actual.values())


def test_source_mix_expected_token_count_is_half_of_total(results, texts):
    mix_pdf = results[jobs.source_mix].to_pandas()
    assert set(mix_pdf.doc_id) == set(texts)
    assert mix_pdf.n_tokens @ mix_pdf.probability == pytest.approx(
        mix_pdf.n_tokens.sum() / 2, rel=0.01
    )


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_is_accurate_on_held_out_documents(results, texts, labels, job):
    label_col, n_folds, held_out_fold, threshold = CLASSIFIERS[job]
    predictions = rows_by_id(results[job])
    assert set(predictions) == set(texts)
    for doc_id, row in predictions.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
        )
        assert row["predicted"] == (row["score"] >= threshold)
    confusion_matrix = Counter(
        (row[label_col], predictions[doc_id]["predicted"])
        for doc_id, row in labels.items()
        if predictions[doc_id]["held_out"]
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] > 3 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, results, texts, labels, tmp_path, job
):
    label_col = CLASSIFIERS[job][0]
    predictions = rows_by_id(results[job])
    tables = {
        "documents": [
            (doc_id, text, None, None, None) for doc_id, text in texts.items()
        ],
        "labels": [
            row | {label_col: row[label_col] ^ predictions[doc_id]["held_out"]}
            for doc_id, row in labels.items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, jobs.SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    assert_same_table(job(spark, str(tmp_path)).toArrow(), results[job])
