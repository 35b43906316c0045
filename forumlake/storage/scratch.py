"""Intermediate results, kept under `spark.checkpoint.dir` so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from forumlake.storage import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# These files are read only a few times, so they are encoded for speed rather than size.
_FAST_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.dictionary.page.size": "1024",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, and so share its disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="forumlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession) -> str:
    """Return a unique shared path for intermediate data that is deleted on application exit."""
    return f"{_application_folder(spark, shared_root(spark))}/{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _application_folder(spark: SparkSession, root: str) -> str:
    return files.create_app_temp_folder(spark, root, "intermediate")


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a shared temporary folder that is deleted when the block exits."""
    return files.temporary_subfolder(spark, shared_root(spark), prefix)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This truncates the lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives the optimizer the actual size when it chooses a join strategy.
    """
    spark = rows.sparkSession
    path = path or intermediate_path(spark)
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, and compute the given aggregate metrics over the written files.

    An `Observation` would avoid this small extra job, but in Spark 4.1 it leaves the session
    unserializable, which breaks MLlib models that are fitted in it afterwards.
    """
    materialized_df = materialize(rows, path)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and row order."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
