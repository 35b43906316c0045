"""Fixed-size bag-of-words vectors. Feature hashing covers every word without a vocabulary."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.text import lexemes
from forumlake.operators.frames import repartition_if_small
from forumlake.storage.scratch import intermediate_path, materialize
from forumlake.tables import struct_of

WORD_BUCKETS = 1 << 16


def count_words_by_group(
    comments: DataFrame, group_key: Column, stop_words: Collection[str]
) -> DataFrame:
    """Return `(group, word, n)`, where `n` counts the group's comments that contain the word."""
    word = F.explode(lexemes(F.col("text"), stop_words, stemmed=False))
    return materialize(
        repartition_if_small(comments, "id")
        .select(group_key.alias("group"), word.alias("word"))
        .groupBy("group", "word")
        .agg(F.count("*").alias("n"))
    )


def word_bucket() -> Column:
    return F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))


def build_hashed_bags(group_words: DataFrame, weight: Column) -> DataFrame:
    """Sum `(group, word)` weights by hash bucket into `(group, indices, values)`, without zeros."""
    bucket_sums = group_words.groupBy("group", word_bucket().alias("index")).agg(
        F.sum(weight).cast("double").alias("value")
    )
    bag = F.sort_array(F.collect_list(F.struct("index", "value"))).alias("bag")
    bags = bucket_sums.where(F.col("value") != 0).groupBy("group").agg(bag)
    return bags.select("group", "bag.index", "bag.value").toDF(
        "group", "indices", "values"
    )


def to_sparse_vectors(bags: DataFrame) -> DataFrame:
    """Convert hashed bags of words to `(group, features)` without leaving the JVM.

    The vectors are written in MLlib's Parquet layout and read back as `VectorUDT`.
    """
    vector_struct = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(WORD_BUCKETS).alias("size"),
        "indices",
        "values",
    )
    spark = bags.sparkSession
    path = intermediate_path(spark)
    bags.select("group", vector_struct.alias("features")).write.parquet(path)
    schema = struct_of(
        {"group": bags.schema["group"].dataType, "features": VectorUDT()}
    )
    return spark.read.schema(schema).parquet(path)
