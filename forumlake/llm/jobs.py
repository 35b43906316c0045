"""Predefined jobs with the signature `(spark, data_dir) -> DataFrame`, using production settings.

The data directory contains `documents.parquet` or `embeddings.parquet`, plus `labels.parquet` for
the supervised jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.boilerplate import remove_boilerplate
from forumlake.llm.bpe import Tokenizer
from forumlake.llm.ftrl import sample_labelled_texts
from forumlake.llm.jaccard import find_jaccard_components
from forumlake.llm.mixing import sample_mixture, with_topics
from forumlake.llm.neighbours import NeighbourIndex
from forumlake.llm.personal_data import KINDS, sanitise
from forumlake.llm.quality_classifier import QualityClassifier
from forumlake.llm.quality_rules import LikelihoodRatio, judge_quality
from forumlake.llm.staging import filter_by_doc_ids
from forumlake.llm.toxicity import MAX_EXAMPLES, ToxicityClassifier
from forumlake.operators.frames import repartition_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Exponents that upweight rare sources, languages and topics without letting them dominate.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(vocab_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from `vocab_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.from_file(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `(doc_id, text)` for the documents labelled as high quality."""
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    return filter_by_doc_ids(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), trusted_ids
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, accepting documents that pass the rules and resemble trusted ones."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    likelihood_ratio = LikelihoodRatio.fit(
        read_trusted_documents(spark, data_dir), docs
    )
    return judge_quality(docs, likelihood_ratio).drop("text")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    components = find_jaccard_components(
        read_table(spark, data_dir, "documents"), count_links=False
    )
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, smoothing the source, language and topic distributions."""
    sampled = sample_mixture(with_topics(_read_documents(spark, data_dir)), MIX_TARGETS)
    return sampled.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "selected")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenized = _read_documents(spark, data_dir).select(
        "doc_id", load_default_tokenizer().round_trip("text").alias("coded")
    )
    token_ids = F.col("coded.token_ids")
    return tokenized.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        _sha256_of_list(token_ids.cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII entities by kind, and list its spans as `kind:start:end`.

    `base_sha256` hashes only the entity spans, while `spans` also includes sensitive terms.
    The report favours recall over precision, so a single text is enough evidence to flag a term.
    """

    def format_spans(*kinds: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
        return F.transform(
            matching_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return sanitise(_read_documents(spark, data_dir), min_texts=1).select(
        "doc_id",
        *(F.size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        _sha256_of_list(format_spans(*KINDS)).alias("base_sha256"),
        F.array_join(format_spans(*KINDS, "term"), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the quality labels and score all documents. 0.3 or more is high quality."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    model = QualityClassifier.fit(
        docs, _read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _build_predictions(docs, is_held_out, model.score("text"), 0.3)


def sample_toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bounded `(text, label)` sample of the training split (two thirds of the labels)."""
    labels = _read_labels(spark, data_dir, "toxic").where(_fold_id(3) != 1)
    return sample_labelled_texts(_read_documents(spark, data_dir), labels, MAX_EXAMPLES)


def toxicity_scores(
    spark: SparkSession, data_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Train on `examples` (default: from `data_dir`) and score documents. 0.7 or more is toxic."""
    examples = (
        sample_toxicity_examples(spark, data_dir) if examples is None else examples
    )
    score = ToxicityClassifier.fit_examples(examples).score("text")
    return _build_predictions(
        _read_documents(spark, data_dir), _fold_id(3) == 1, score, 0.7
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each `vec_id` divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return NeighbourIndex.build(vectors, 5).search(
        vectors.where(F.col("vec_id") % 50 == 0), 5
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _build_predictions(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    """Score and classify documents. Null IDs are never trained on, so they count as held out."""
    is_unseen = F.coalesce(is_held_out, F.lit(True))
    scored = docs.select("doc_id", is_unseen.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def _sha256_of_list(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)
