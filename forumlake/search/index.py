"""Persistent inverted index that maps lexemes to comments.

Postings are hash-partitioned into shards by lexeme and sorted within each file. A lookup reads one
shard per lexeme, and only the pages whose min/max range includes that lexeme. Each posting is
tagged with its comment's data file, so a search can prune files that have no hits. If that file has
since been rewritten, the table's log identifies its replacement.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import (
    array_literal,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from forumlake.search.analysis import (
    extract_query_lexemes,
    build_posting_lists,
    scan_for_terms,
)
from forumlake.storage.coverage import IndexCoverage, covering
from forumlake.storage.scratch import materialize_measured
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, POSTING

_MIN_SHARDS = 8
_MAX_SHARDS = 4_096
_SHARD_SCALE_BYTES = 256 << 10
_MAX_IDS_IN_FILTER = 1_000
_IDS_PER_TASK = 1_000_000
_IDS_PER_CHUNK = 128
# Sentinel file tag for rows that don't come directly from a file scan.
_UNTAGGED = -1

_log = logging.getLogger(__name__)


class SearchIndex:
    """An inverted index backed by a warehouse's `posting` table and its build-time stop words."""

    def __init__(self, warehouse: Warehouse) -> None:
        properties = warehouse.properties(POSTING)
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._stop_words = frozenset(properties["stop_words"])
        self._shards = properties["shards"]

    @classmethod
    def build(
        cls,
        comments: DataFrame,
        stop_words: Collection[str],
        warehouse: Warehouse,
        shards: int | None = None,
    ) -> SearchIndex:
        """Build the index from scratch.

        By default, shard count and size both scale with the input: 64 shards for 1 GB of comments,
        2,048 for 1 TB.
        """
        estimated_shards = math.isqrt(estimated_bytes(comments) // _SHARD_SCALE_BYTES)
        shards = shards or min(max(estimated_shards, _MIN_SHARDS), _MAX_SHARDS)
        postings = _partition_postings(
            build_posting_lists(_with_file_tag(comments), stop_words), shards
        )
        coverage_metadata = covering(warehouse, COMMENT, comments)
        warehouse.replace(
            POSTING,
            postings,
            notes=coverage_metadata,
            shards=shards,
            stop_words=sorted(stop_words),
        )
        return cls(warehouse)

    def update(self) -> DataFrame:
        """Incrementally index comments added since the last update, and return the new postings.

        Reads only new files, and removes the postings of deleted comments. An interrupted update
        neither loses nor duplicates postings.
        """

        def build_postings(comments: DataFrame) -> DataFrame:
            return _partition_postings(
                build_posting_lists(_with_file_tag(comments), self._stop_words),
                self._shards,
            )

        return self._coverage().catch_up(build_postings).select("lexeme", "id")

    def refresh(self) -> None:
        """Update the index, or rebuild it with the same settings if the table was rewritten."""
        if self._coverage().is_stale:
            comments = self._warehouse.read(COMMENT)
            self.build(comments, self._stop_words, self._warehouse, self._shards)
        else:
            self.update()

    def postings(self) -> DataFrame:
        """Return all postings as `(lexeme, id)`."""
        return self._warehouse.read(POSTING).select("lexeme", "id")

    def matching_ids(self, terms: str) -> DataFrame:
        """Return `(id, file_tag)` for the comments that contain every lexeme of `terms`.

        A query with no lexemes matches nothing.
        """
        return self._matching(terms, self._warehouse.read(POSTING))

    def search(self, terms: str, comments: DataFrame | None = None) -> DataFrame:
        """Return the comments that match `terms`, reading only the files that contain hits.

        A small set of hits is also pushed down as a filter to skip pages within those files. A
        larger set is joined, using a broadcast join if its row count and size on disk allow.

        Args:
            comments: The indexed rows. Defaults to the warehouse's comment table, in which case
                rows added since the last index update are scanned.
        """
        coverage = self._coverage()
        if comments is not None:
            return self._fetch(self._matching(terms, coverage.index_rows()), comments)
        comments = self._warehouse.read(COMMENT)
        if coverage.is_stale:
            _log.warning(
                "Scanning the comments, which were rewritten after they were indexed"
            )
            return scan_for_terms(comments, terms, self._stop_words)
        indexed_matches = self._fetch(
            self._matching(terms, coverage.index_rows()), comments
        )
        return coverage.corrected(
            indexed_matches, lambda df: scan_for_terms(df, terms, self._stop_words)
        )

    def _coverage(self) -> IndexCoverage:
        return IndexCoverage(self._warehouse, POSTING, ["text"])

    def _matching(self, terms: str, postings: DataFrame) -> DataFrame:
        query_lexemes = extract_query_lexemes(self._spark, terms, self._stop_words)
        shards = [
            zlib.crc32(lexeme.encode()) % self._shards for lexeme in query_lexemes
        ]
        hits = postings.where(
            F.col("shard").isin(shards) & F.col("lexeme").isin(query_lexemes)
        )
        if len(query_lexemes) > 1:
            hits = (
                hits.groupBy("id", "file_tag")
                .count()
                .where(F.col("count") == len(query_lexemes))
            )
        return hits.select("id", "file_tag")

    def _with_successors(self, tags: set[int]) -> set[int]:
        """Return `tags` plus the tags of the comment files that replaced the tagged files."""
        files = (
            self._warehouse.manifest(COMMENT).files
            if self._warehouse.exists(COMMENT)
            else ()
        )
        lineages = (
            {zlib.crc32(name.encode()) for name in (file.name, *file.replaced)}
            for file in files
        )
        return tags.union(*(lineage for lineage in lineages if lineage & tags))

    def _fetch(self, hits: DataFrame, comments: DataFrame) -> DataFrame:
        hits, metrics = materialize_measured(
            hits,
            n=F.count("*"),
            tags=F.collect_set(F.coalesce("file_tag", F.lit(_UNTAGGED))),
        )
        if _UNTAGGED not in metrics["tags"]:
            tags = array_literal(
                [_UNTAGGED, *self._with_successors(set(metrics["tags"]))], "long"
            )
            comments = comments.where(F.array_contains(tags, _file_tag(comments)))
        if metrics["n"] <= _MAX_IDS_IN_FILTER:
            return comments.where(F.col("id").isin([row.id for row in hits.collect()]))
        return _filter_by_ids(comments, hits.select("id"), metrics["n"])


def _filter_by_ids(comments: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Semi-join the comments with `ids`. Each task buffers a bounded number of ids and no text.

    Without the hint, Spark would use a sort-merge join once the ids are too large to broadcast.
    """
    if n_ids <= _IDS_PER_TASK and fits_broadcast(ids):
        return comments.join(F.broadcast(ids), "id", "left_semi")
    n_partitions = max(n_ids // _IDS_PER_TASK + 1, shuffle_partitions(ids.sparkSession))
    ids = ids.repartition(n_partitions, "id").hint("shuffle_hash")
    return comments.repartition(n_partitions, "id").join(ids, "id", "left_semi")


def _file_tag(comments: DataFrame) -> Column:
    """Hash each row's source file name. A filter on this prunes files before they are opened."""
    try:
        return F.crc32(comments.metadataColumn("_metadata")["file_name"])
    except AnalysisException:
        return F.lit(_UNTAGGED).cast("long")


def _with_file_tag(comments: DataFrame) -> DataFrame:
    return comments.withColumn("file_tag", _file_tag(comments))


def _partition_postings(posting_lists: DataFrame, shards: int) -> DataFrame:
    """Partition and sort postings for writing. Rebalancing splits skewed shards across tasks.

    The writer sorts its input unless Spark knows the ordering, which `explode` discards. Posting
    lists are therefore sorted in chunks and flattened with a broadcast join, which preserves the
    ordering. This avoids buffering individual postings, which take several times more memory.
    """
    shard = F.pmod(F.crc32(F.col("lexeme").cast("binary")), F.lit(shards)).cast("int")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_CHUNK)
    )
    n_ids = F.col("id").cast("int")
    array_indices = posting_lists.sparkSession.range(
        1, _IDS_PER_CHUNK + 1, numPartitions=1
    ).select(
        n_ids.alias("n_ids"), F.explode(F.sequence(F.lit(0), n_ids - 1)).alias("place")
    )
    return (
        posting_lists.withColumn("shard", shard)
        .hint("rebalance", "shard")
        .withColumn("ids", F.explode(chunks))
        .sortWithinPartitions("shard", "lexeme")
        # This always-true filter stops the optimizer from eliminating the sort below the join.
        .where(F.spark_partition_id() >= 0)
        .join(F.broadcast(array_indices), F.size("ids") == F.col("n_ids"))
        .select("lexeme", F.get("ids", "place").alias("id"), "file_tag", "shard")
        .sortWithinPartitions("shard", "lexeme")
    )
