"""Extract selected subreddits from the dumps into per-subreddit zstd dump folders.

Each run writes a new numbered folder, which supersedes earlier runs once its marker file exists.
An interrupted run leaves the previous extracts readable, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET, check_file_budget
from forumlake.operators.frames import union_all
from forumlake.sources.archives import ZSTD_SUFFIX, resolve_uri
from forumlake.sources.dumps import DUMP_ORDER, Dumps
from forumlake.sources.records import KINDS, is_accepted, is_bad, classify_lines
from forumlake.storage import files
from forumlake.storage.scratch import materialize, temporary_folder

_READY_MARKER = ".ready"
_PREFIX_AND_MONTH_LENGTH = len("RC_YYYY-MM")


def extract_subreddits(
    dumps: Dumps,
    subreddits: Sequence[str],
    folder: str,
    *,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> dict[str, str]:
    """Copy each subreddit's accepted lines, unchanged and in dump order, and return the folders.

    Output file names keep the prefix and month of their source files.

    Raises:
        ErrorBudgetExceeded: If any file has more than `budget` bad lines. No output is written.
    """
    spark, subreddits = dumps.spark, list(dict.fromkeys(subreddits))
    folder = files.qualify_path(spark, folder)
    extract_no = F.array_position(
        F.lit(subreddits).cast("array<string>"), F.col("subreddit")
    )
    classified = union_all(
        classify_lines(dumps, kind).select(
            *DUMP_ORDER, "line", "outcome", extract_no.alias("extract_no")
        )
        for kind in KINDS
    )
    with temporary_folder(spark, "extract") as temp_dir:
        staged = materialize(
            classified.where(is_bad() | (F.col("extract_no") > 0)), f"{temp_dir}/lines"
        )
        check_file_budget(staged.where(is_bad()), budget)

        run_ids = [name.partition(".")[0] for name in files.list_names(spark, folder)]
        run_id = f"{max(map(int, filter(str.isdigit, run_ids)), default=0) + 1:06d}"
        subdirs = {
            name: f"{run_id}/{n}_{re.sub('[^A-Za-z0-9]', '_', name)}"
            for n, name in enumerate(subreddits, 1)
        }
        for subdir in [run_id, *subdirs.values()]:
            files.make_folder(spark, f"{folder}/{subdir}")
        uris = [
            files.to_uri(spark, f"{folder}/{subdir}") for subdir in subdirs.values()
        ]
        (
            staged.where(is_accepted())
            .orderBy("extract_no", *DUMP_ORDER)
            .select(
                "extract_no",
                F.rpad("file_name", _PREFIX_AND_MONTH_LENGTH, " ").alias("stem"),
                "line",
            )
            .mapInArrow(partial(_write_files, uris), "n_files long")
            .collect()
        )
    files.write_text(spark, f"{folder}/{run_id}{_READY_MARKER}", json.dumps(subdirs))
    return get_current_extracts(spark, folder)


def get_current_extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return each subreddit's dump folder from the latest completed run."""
    markers = [
        name for name in files.list_names(spark, folder) if name.endswith(_READY_MARKER)
    ]
    subdirs = (
        json.loads(files.read_text(spark, f"{folder}/{markers[-1]}")) if markers else {}
    )
    return {name: f"{folder}/{subdir}" for name, subdir in subdirs.items()}


def _write_files(
    uris: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's lines. Temp files are renamed once complete, so task retries are safe."""
    task_context = TaskContext.get()
    rows = (row for batch in batches for row in batch.to_pylist())
    n_files = 0
    for (extract_no, stem), file_rows in groupby(
        rows, itemgetter("extract_no", "stem")
    ):
        file_system, output_dir = resolve_uri(uris[extract_no - 1])
        temp_path = f"{output_dir}/_attempt_{task_context.taskAttemptId()}"
        stream = file_system.open_output_stream(temp_path, compression=None)
        with zstandard.ZstdCompressor(write_checksum=True).stream_writer(
            stream
        ) as writer:
            for row in file_rows:
                writer.write(row["line"].encode() + b"\n")
        file_system.move(
            temp_path,
            f"{output_dir}/{stem}_{task_context.partitionId():07d}{ZSTD_SUFFIX}",
        )
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
