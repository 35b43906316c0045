"""Turn raw documents into token ids: filter, clean, deduplicate, mix and encode them.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir` is
the data directory containing `documents.parquet` and `labels.parquet`. All stages but the last
return exactly the columns of `documents`. Every stage returns an empty DataFrame for empty input
and processes texts of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import jobs
from forumlake.llm.boilerplate import remove_boilerplate
from forumlake.llm.columns import has_words, text_or_empty
from forumlake.llm.jaccard import drop_near_duplicates
from forumlake.llm.mixing import sample_mixture, with_topics
from forumlake.llm.quality_rules import LikelihoodRatio, judge_quality
from forumlake.operators.frames import repartition_if_small
from forumlake.storage.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or unlike the trusted set in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = repartition_if_small(docs.select(*COLUMNS), "doc_id")
    ratio_model = LikelihoodRatio.fit(jobs.read_trusted_documents(spark, sf_dir), docs)
    return judge_quality(docs, ratio_model).where("kept").select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more sources, keeping each only in its first document.

    Documents left without words are dropped, and `n_chars` is recomputed for modified texts.
    Unmodified rows, including those with null or empty text, pass through unchanged.
    """
    cleaned = remove_boilerplate(docs.select(*COLUMNS), keep_first=True)
    is_unchanged = F.col("n_removed_lines") == 0
    return (
        cleaned.where(is_unchanged | has_words(F.col("text")))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near or exact duplicates.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is a separate category, and a null text has no tokens.
    """
    sampled = sample_mixture(with_topics(docs.select(*COLUMNS)), jobs.MIX_TARGETS)
    return sampled.where("selected").select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text has no tokens."""
    encoded = docs.select(
        *COLUMNS, jobs.load_default_tokenizer().round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        "coded.token_ids",
        (F.col("coded.decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", sample_to_targets),
    ("byte_bpe", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
