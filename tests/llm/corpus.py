"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.jobs import SCHEMAS
from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nleading and trailing\n\n",
    "no\u00a0break\u2028or\u0085split\x1chere",
    "nul\x00inside \x00 \x00\x00",
    "ÉCOLE école İstanbul straße 日本語 😀😀 e\u0301",
    "\ufeffmarked 'quoted' \"twice\" back\\slash `tick`",
]

_SYLLABLES = "ka lo mi ne su ra ti vo be da fu go hi jo pe ze".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, where short words recur often and long words rarely."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int = 80) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def make_full_docs_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build the five-column documents DataFrame from `(doc_id, text, lang, source)` rows."""
    rows_with_length = [(*row, row[1] and len(row[1]) or 0) for row in rows]
    return make_df(spark, rows_with_length, SCHEMAS["documents"])


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns set to their own names, plus one whose name needs escaping."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*column_names, "a.`b` c"])
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    component_ids = list(range(n_nodes))
    for src, dst in edges:
        min_id, max_id = sorted((component_ids[src], component_ids[dst]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return component_ids
