"""Blocklist that keeps erased authors from being re-ingested from dumps that still contain them.

The warehouse stores SHA-256 hashes of their names, and every ingestion path checks the blocklist.
Hashing hides the plaintext name, but a guessed name can still be confirmed against its hash.
A warehouse that has never blocked an author has no blocklist table, and its loads skip the check.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import lookup_join
from forumlake.storage.row_changes import delete_where
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import BLOCKED_AUTHOR

_HASH_COLUMN = BLOCKED_AUTHOR.key
_AUTHOR_VALUE_PATTERN = r'"author"\s*+:\s*+("(?:[^"\\]++|\\.)*+")'


def block_authors(warehouse: Warehouse, authors: Collection[str]) -> None:
    """Add authors to the blocklist by exact name. Nothing is written if all are already blocked."""
    new_df = warehouse.spark.createDataFrame(
        pa.table({_HASH_COLUMN: pa.array(_hash_authors(authors), "str")})
    )
    if not warehouse.exists(BLOCKED_AUTHOR):
        warehouse.replace(BLOCKED_AUTHOR, new_df.coalesce(1))
    elif not (
        new_df := new_df.join(warehouse.read(BLOCKED_AUTHOR), _HASH_COLUMN, "left_anti")
    ).isEmpty():
        warehouse.append(BLOCKED_AUTHOR, new_df.coalesce(1))


def unblock_authors(warehouse: Warehouse, authors: Collection[str]) -> int:
    """Unblock authors for future loads, and return the number removed from the blocklist."""
    matches_author = F.col(_HASH_COLUMN).isin(_hash_authors(authors))
    if not warehouse.exists(BLOCKED_AUTHOR):
        return 0
    return delete_where(warehouse, BLOCKED_AUTHOR, matches_author)


def with_blocked_flag(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `is_barred`, true if `author` is on the blocklist. Null authors are never blocked."""
    if not warehouse.exists(BLOCKED_AUTHOR):
        return df.withColumn("is_barred", F.lit(False))
    blocklist_df = warehouse.read(BLOCKED_AUTHOR).withColumn("is_barred", F.lit(True))
    flagged_df = lookup_join(
        df.withColumn(_HASH_COLUMN, F.sha2("author", 256)),
        blocklist_df,
        _HASH_COLUMN,
        "left",
    )
    return flagged_df.select(*df.columns, F.isnotnull("is_barred").alias("is_barred"))


def drop_blocked_authors(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out rows from blocked authors. No-op if there is no `author` column."""
    if "author" not in df.columns or not warehouse.exists(BLOCKED_AUTHOR):
        return df
    return with_blocked_flag(df, warehouse).where(~F.col("is_barred")).drop("is_barred")


def extract_authors(line: Column | str) -> Column:
    """Extract the string values of all `author` keys in a line, even if it is malformed JSON."""

    def parse_json_string(token: Column) -> Column:
        return F.get(
            F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), 0
        )

    return F.transform(
        F.regexp_extract_all(line, F.lit(_AUTHOR_VALUE_PATTERN), 1), parse_json_string
    )


def _hash_authors(authors: Collection[str]) -> list[str]:
    if isinstance(authors, str):
        raise TypeError("Give the authors as a list of names")
    return sorted({hashlib.sha256(name.encode()).hexdigest() for name in authors})
