"""Approximate nearest neighbour search with learned partitions, following Dong et al. (ICLR 2020).

1. Split the k-NN graph of a bounded sample into balanced partitions.
2. Train a small classifier to predict the partitions of a vector and its neighbours.
3. Assign every row to its highest-scoring partition.
4. Probe each query's highest-scoring partitions and rank their rows by exact cosine similarity.

The probe count is calibrated by running sample queries with brute-force search and choosing the
smallest count that reaches the target recall. Clustered data needs few probes.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.cosines import (
    MATRIX_CELLS,
    to_scaled_matrix,
    find_nearest_rows,
    normalize_rows,
)
from forumlake.llm.graph_partition import partition_graph
from forumlake.llm.router import Router
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.frames import array_literal, shuffle_partitions
from forumlake.operators.ranking import top_per_group
from forumlake.storage import files
from forumlake.storage.scratch import materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 32
_MAX_SAMPLE_VALUES = 1 << 24
_TILE_VALUES = 1 << 20
_TILE_KEYS = ("partition", "row_block", "query_block")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourIndex:
    """A partitioned index over the valid rows of a `(vec_id, embedding)` table.

    A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null,
    is all zeros, contains a null or non-finite value, or doesn't have the table's most common
    dimension. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are
    ignored. An empty index returns no results.

    Attributes:
        sizes: The number of rows in each partition.
        probes: The number of partitions to probe per query.
        recall: The recall measured on the calibration queries at that probe count.
    """

    rows: DataFrame
    width: int
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float = 1.0
    tile_values: int = _TILE_VALUES

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        min_recall: float = 0.97,
        *,
        sample_rows: int = 20_000,
        trial_queries: int = 400,
        tile_values: int = _TILE_VALUES,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Learn roughly sqrt(row count) partitions and index every valid row.

        Args:
            k, min_recall: Calibrate the probe count so that recall@k reaches `min_recall`.
            sample_rows: Maximum number of training rows. The sample is also capped at 2^24 values.
            trial_queries: Maximum number of queries used to measure recall against brute force.
            tile_values: Approximate number of vector values in a task's row block, and likewise
                in its query block.
        """
        spark = vectors.sparkSession
        rng = np.random.default_rng(seed)
        valid_vectors = _filter_valid_vectors(vectors)
        width_counts = valid_vectors.groupBy(F.size("embedding").alias("width")).count()
        width, n_rows = width_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
        if not n_rows:
            return cls(valid_vectors, width, None, np.zeros(1, np.int64), 1)

        with prompt_shuffle_cleanup(spark):
            rows = materialize(_deduplicate_by_id(valid_vectors, width))
            n_rows = rows.count()
            sample = _sample_by_hash(
                rows, n_rows, min(sample_rows, _MAX_SAMPLE_VALUES // width), seed
            )
            unit_vectors = normalize_rows(
                to_scaled_matrix(sample.toArrow()["embedding"], width)
            )
            router = _train_router(
                spark, np.unique(unit_vectors.astype("f4"), axis=0), n_rows, rng
            )
            assigned = materialize(
                rows.withColumn("partition", _predict_partition(router, width))
            )
            sizes = _counts(assigned.select("partition"), router.output.shape[1])
            exact_index = cls(
                assigned, width, router, sizes, len(sizes), tile_values=tile_values
            )
            calibration_queries = _sample_by_hash(rows, n_rows, trial_queries, seed + 1)
            return exact_index._calibrated(calibration_queries, k, min_recall)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load an index written by `save`, without retraining or recalibrating."""
        model = json.loads(files.read_text(spark, f"{path}/model.json"))
        router = model.pop("router")
        sizes = np.array(model.pop("sizes"), np.int64)
        rows = spark.read.parquet(f"{path}/rows")
        return cls(
            rows, router=router and Router.from_plain(router), sizes=sizes, **model
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later applications can `open` it.

        The model file is written last, so a partially written index can't be opened.
        """
        self.rows.write.parquet(f"{path}/rows")
        model = {
            name: getattr(self, name)
            for name in ("width", "probes", "recall", "tile_values")
        }
        model |= {
            "sizes": self.sizes.tolist(),
            "router": self.router and self.router.to_plain(),
        }
        files.write_text(
            self.rows.sparkSession, f"{path}/model.json", json.dumps(model)
        )

    def with_rows(
        self,
        vectors: DataFrame,
        k: int = 5,
        min_recall: float = 0.97,
        *,
        trial_queries: int = 400,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Return a new index with `vectors` upserted by id.

        The router isn't retrained, but the probe count is recalibrated, so data drift increases
        the probe count instead of lowering recall. If the index is empty, it is built from scratch.
        """
        if self.router is None:
            return self.build(
                vectors, k, min_recall, trial_queries=trial_queries, seed=seed
            )
        with prompt_shuffle_cleanup(vectors.sparkSession):
            updates = _deduplicate_by_id(_filter_valid_vectors(vectors), self.width)
            updates = materialize(
                updates.withColumn(
                    "partition", _predict_partition(self.router, self.width)
                )
            )
            unchanged = self.rows.join(updates.select("vec_id"), "vec_id", "left_anti")
            merged = materialize(unchanged.unionByName(updates))
            sizes = _counts(merged.select("partition"), len(self.sizes))
            calibration_queries = _sample_by_hash(
                merged, int(sizes.sum()), trial_queries, seed + 1
            )
            exact_index = replace(self, rows=merged, sizes=sizes).brute_force()
            return exact_index._calibrated(calibration_queries, k, min_recall)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's approximate top `k` neighbours.

        Queries are `(vec_id, embedding)` rows and never match their own id. `score` is the cosine
        similarity in double precision, with ties broken by ascending id. If the probed partitions
        have too few rows, more are probed, so a query gets `k` results if the table has them.
        """
        if self.router is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        return self._nearest(queries, k).drop("probe")

    def brute_force(self) -> NeighbourIndex:
        """Return an exact index over the same rows that probes every partition."""
        return replace(self, probes=len(self.sizes), recall=1.0)

    def _calibrated(
        self, queries: DataFrame, k: int, min_recall: float
    ) -> NeighbourIndex:
        cum_hits = _counts(
            self._nearest(queries, k).select("probe"), len(self.sizes)
        ).cumsum()
        if not cum_hits[-1]:
            return self
        recalls = cum_hits / cum_hits[-1]
        probes = min(int(recalls.searchsorted(min_recall)) + 1, len(recalls))
        recall = float(recalls[probes - 1])
        _log.info(
            "Probing %d of %d partitions has recall %.3f", probes, len(recalls), recall
        )
        return replace(self, probes=probes, recall=recall)

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the search and add `probe`, the zero-based index of the probe that found each result.

        Each partition's rows and queries are split into blocks, and a task ranks one pair of blocks
        at a time. This spreads a hot partition across many tasks and bounds the memory of each.
        """
        width = self.width
        block_rows = self.tile_values // self.width + 1

        def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            query_idx, row_idx, scores = find_nearest_rows(
                *(
                    query_block["vec_id"].to_numpy(),
                    to_scaled_matrix(query_block["embedding"], width),
                ),
                *(
                    row_block["vec_id"].to_numpy(),
                    to_scaled_matrix(row_block["embedding"], width),
                ),
                k,
            )
            ids = {
                "query_id": query_block["vec_id"].take(query_idx),
                "vec_id": row_block["vec_id"].take(row_idx),
            }
            return pa.table(
                ids | {"score": scores, "probe": query_block["probe"].take(query_idx)}
            )

        def count_blocks(counts: np.ndarray) -> Column:
            return array_literal((counts // block_rows + 1).tolist(), "long")[
                F.col("partition")
            ]

        def group_by_tile(
            df: DataFrame,
            salt_col: str,
            replica_col: str,
            n_salts: Column,
            n_replicas: Column,
        ):
            return (
                df.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), n_salts))
                .withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0).cast("long"), n_replicas - 1)),
                )
                .repartition(n_tasks, *_TILE_KEYS)
                .groupBy(*_TILE_KEYS)
            )

        routed = _deduplicate_by_id(_filter_valid_vectors(queries), width).withColumn(
            "route", self._route(k)
        )
        query_probes = materialize(routed).select(
            "vec_id", "embedding", F.posexplode("route").alias("probe", "partition")
        )
        query_counts = _counts(query_probes.select("partition"), len(self.sizes))
        n_tiles = int(((query_counts / block_rows) * (self.sizes / block_rows)).sum())
        n_tasks = max(n_tiles, shuffle_partitions(queries.sparkSession))
        n_row_blocks = count_blocks(self.sizes)
        n_query_blocks = count_blocks(query_counts)
        probed_rows = self.rows.where(
            array_literal(query_counts.tolist(), "long")[F.col("partition")] > 0
        )
        candidates = (
            group_by_tile(
                query_probes, "query_block", "row_block", n_query_blocks, n_row_blocks
            )
            .cogroup(
                group_by_tile(
                    probed_rows,
                    "row_block",
                    "query_block",
                    n_row_blocks,
                    n_query_blocks,
                )
            )
            .applyInArrow(rerank, "query_id long, vec_id long, score double, probe int")
        )
        return top_per_group(
            candidates, "query_id", [F.desc("score"), "vec_id"], k
        ).select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score", "probe"
        )

    def _route(self, k: int) -> Column:
        """List a query's top `probes` partitions, best first, or more if needed for `k` results."""
        router = self.router
        width = self.width
        sizes = self.sizes
        probes = self.probes

        @F.arrow_udf("array<int>")
        def route(embeddings: pa.Array) -> pa.Array:
            logits = router.logits(normalize_rows(to_scaled_matrix(embeddings, width)))
            order = np.argsort(-logits, axis=1, kind="stable").astype(np.int32)
            rows_before = sizes[order].cumsum(axis=1) - sizes[order]
            is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            offsets = np.append(0, is_probed.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, order[is_probed])

        return route("embedding")


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true `(query_id, vec_id)` pairs retrieved, or 1 if there are none."""
    retrieved = results.select("query_id", "vec_id", F.lit(1.0).alias("is_found"))
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("is_found")), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id")
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
        & ~F.exists("embedding", lambda value: value.isNull())
    )


def _deduplicate_by_id(vectors: DataFrame, width: int) -> DataFrame:
    matching_width = vectors.where(F.size("embedding") == width)
    return matching_width.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _predict_partition(router: Router, width: int) -> Column:
    @F.arrow_udf("int")
    def predict(embeddings: pa.Array) -> pa.Array:
        logits = router.logits(normalize_rows(to_scaled_matrix(embeddings, width)))
        return pa.array(logits.argmax(axis=1), pa.int32())

    return predict("embedding")


def _sample_by_hash(df: DataFrame, n_rows: int, limit: int, seed: int) -> DataFrame:
    """Sample the rows with the smallest hashes. Prefiltering avoids `limit` rows from each task."""
    unit_hash = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    return (
        df.where(unit_hash <= (2 * limit + 50) / n_rows)
        .orderBy(unit_hash, "vec_id")
        .limit(limit)
    )


def _counts(indices: DataFrame, length: int) -> np.ndarray:
    counts = np.zeros(length, np.int64)
    for index, count in indices.groupBy(*indices.columns).count().collect():
        counts[index] = count
    return counts


def _train_router(
    spark: SparkSession, sample: np.ndarray, n_rows: int, rng: np.random.Generator
) -> Router:
    target_partitions = min(
        math.isqrt(n_rows), len(sample) // _MIN_SAMPLES_PER_PARTITION
    )
    n_levels = max(target_partitions.bit_length() - 1, 0)
    neighbours = build_neighbour_graph(
        spark, sample, min(_GRAPH_DEGREE, len(sample) - 1)
    )
    labels = partition_graph(neighbours, n_levels, rng)
    return Router.fit(
        sample, np.column_stack([labels, labels[neighbours]]), 1 << n_levels, rng
    )


def build_neighbour_graph(
    spark: SparkSession, sample: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each unit vector's `degree` nearest neighbours, found in parallel."""
    if not degree:
        return np.empty((len(sample), 0), np.int64)
    broadcast_sample = spark.sparkContext.broadcast(sample)
    block_rows = MATRIX_CELLS // len(sample) + 1

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_vectors = broadcast_sample.value
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            nodes = np.arange(start, min(start + block_rows, len(unit_vectors)))
            similarities = unit_vectors[nodes] @ unit_vectors.T
            similarities[nodes - start, nodes] = -np.inf
            nearest = np.argpartition(similarities, -degree, axis=1)[:, -degree:]
            yield pa.record_batch(
                {"node": nodes.repeat(degree), "neighbour": nearest.ravel()}
            )

    edges = spark.range(0, len(sample), block_rows).mapInArrow(
        find_edges, "node long, neighbour long"
    )
    sorted_edges = edges.toArrow().sort_by(
        [("node", "ascending"), ("neighbour", "ascending")]
    )
    broadcast_sample.destroy()
    return sorted_edges["neighbour"].to_numpy().reshape(-1, degree)
