"""Stream lines from dump archives.

Dumps are compressed with a zstd window of up to 2 GiB, which Spark's built-in codec rejects. They
are therefore decompressed in Python in bounded batches, so a file's contents can be far larger than
memory. Windows are allocated outside the JVM heap, and each executor limits how many are in use at
once (see `windows`). Account for them in `spark.executor.memoryOverhead`.
"""

from __future__ import annotations

import io
import re
import string
from collections.abc import Generator, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.sources import windows

LINE_SCHEMA = "file_name string, line_no long, line string"
ZSTD_SUFFIX = ".zst"
# The largest zstd window that dumps are compressed with: 2 GiB.
MAX_WINDOW_BYTES = 1 << 31

_BATCH_BYTES = 4 << 20
# zstd's maximum compression ratio is 32,768:1, so one read yields at most 128 MiB.
_COMPRESSED_READ_BYTES = 4 << 10
_ALWAYS_SMALL_BYTES = 64 << 10
_SPLIT_BYTES = 128 << 20
_LINES_PER_BLOCK = 1_000


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt or truncated."""


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Return `(file_name, line_no, line)` for every line of every file.

    Args:
        archives: One row per file: `file_name`, and either its bytes in `content` or its URI in
            `path`. Files ending in `.zst` are decompressed; others are read as plain text.

    Lines are split on LF only and numbered from 1. Invalid UTF-8 is replaced with U+FFFD.
    """
    n_slots = windows.slots_per_executor(archives.sparkSession)
    return _select_source_columns(archives).mapInArrow(
        partial(_read_line_batches, n_slots=n_slots), LINE_SCHEMA
    )


def measure(archives: DataFrame) -> DataFrame:
    """Return `(file_name, n_lines, unpacked_bytes)` per file, read as in `read_archive_lines`."""
    schema = "file_name string, n_lines long, unpacked_bytes long"
    n_slots = windows.slots_per_executor(archives.sparkSession)
    return _select_source_columns(archives).mapInArrow(
        partial(_measure_batches, n_slots=n_slots), schema
    )


def read_and_repartition_lines(archives: DataFrame) -> DataFrame:
    """Read archives, repartitioning the lines of large ones across the cluster.

    A zstd stream isn't splittable, so a single task has to decompress it. Parsing costs several
    times as much and can be parallelized. An archive is large if its `size` exceeds half the
    average bytes per core; the others are parsed in the task that reads them, without a shuffle.
    """
    total_size, max_size = archives.agg(F.sum("size"), F.max("size")).fillna(0).first()
    n_cores = archives.sparkSession.sparkContext.defaultParallelism
    size_threshold = max(total_size // n_cores // 2, _ALWAYS_SMALL_BYTES)

    def rebalance_and_read(files: DataFrame) -> DataFrame:
        n_partitions = min(n_cores, total_size // _ALWAYS_SMALL_BYTES)
        has_few_splits = total_size < n_cores * _SPLIT_BYTES
        return read_archive_lines(
            files.repartition(n_partitions)
            if has_few_splits and n_partitions > 1
            else files
        )

    if max_size <= size_threshold:
        return rebalance_and_read(archives)
    is_large = F.col("size") > size_threshold
    block_id = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    repartitioned = rebalance_and_read(archives.where(is_large)).repartition(
        "file_name", block_id
    )
    return rebalance_and_read(archives.where(~is_large)).unionByName(repartitioned)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use inside a task."""
    # Hadoop leaves non-ASCII characters unescaped and has its own schemes for S3.
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


def _select_source_columns(archives: DataFrame) -> DataFrame:
    return archives.select(
        "file_name", "content" if "content" in archives.columns else "path"
    )


def _read_line_batches(
    batches: Iterable[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    for file_name, chunks in _iter_file_contents(batches, n_slots):
        yield from _number_lines(file_name, _split_lines(chunks))


def _measure_batches(
    batches: Iterable[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    for file_name, chunks in _iter_file_contents(batches, n_slots):
        n_bytes = 0
        n_newlines = 0
        has_partial_line = False
        for chunk in filter(None, chunks):
            n_bytes += len(chunk)
            n_newlines += chunk.count(b"\n")
            has_partial_line = not chunk.endswith(b"\n")
        stats = {
            "n_lines": [n_newlines + has_partial_line],
            "unpacked_bytes": [n_bytes],
        }
        yield pa.record_batch({"file_name": [file_name], **stats})


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], n_slots: int
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's name and decompressed chunks. Consume the chunks before advancing."""
    for batch in batches:
        for archive in batch.to_pylist():
            file_name = archive["file_name"]
            with _open_archive(archive) as stream:
                if file_name.endswith(ZSTD_SUFFIX):
                    yield file_name, _decompress(stream, file_name, n_slots)
                else:
                    yield file_name, iter(partial(stream.read, _BATCH_BYTES), b"")


def _open_archive(archive: dict[str, Any]) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file_system, path = resolve_uri(archive["path"])
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    )


def _decompress(stream: BinaryIO, file_name: str, n_slots: int) -> Iterator[bytes]:
    """Yield decompressed chunks, processing one zstd frame at a time to detect truncation."""
    unused_data = b""
    try:
        while frame_start := unused_data + stream.read(
            _COMPRESSED_READ_BYTES - len(unused_data)
        ):
            # The frame's decompressor and its window are freed before the slot is released.
            with ExitStack() as exit_stack:
                unused_data = yield from _decompress_frame(
                    frame_start, stream, exit_stack, n_slots
                )
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"{file_name} is damaged: {error}") from error


def _decompress_frame(
    frame_start: bytes, stream: BinaryIO, exit_stack: ExitStack, n_slots: int
) -> Generator[bytes, None, bytes]:
    """Yield one frame's decompressed chunks, and return any bytes read past its end."""
    decompressor = zstandard.ZstdDecompressor(
        max_window_size=MAX_WINDOW_BYTES
    ).decompressobj()
    n_bytes = 0
    for compressed in chain(
        [frame_start], iter(partial(stream.read, _COMPRESSED_READ_BYTES), b"")
    ):
        chunk = decompressor.decompress(compressed)
        yield chunk
        if decompressor.eof:
            return decompressor.unused_data
        crossed_threshold = n_bytes <= windows.FREE_BYTES < n_bytes + len(chunk)
        if crossed_threshold and _get_window_size(frame_start) > windows.FREE_BYTES:
            exit_stack.enter_context(windows.window_slot(n_slots))
        n_bytes += len(chunk)
    raise zstandard.ZstdError("it ends inside a frame")


def _get_window_size(frame_start: bytes) -> int:
    return zstandard.get_frame_parameters(frame_start).window_size


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Regroup arbitrary byte chunks into batches of complete lines."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BATCH_BYTES and b"\n" in chunk:
            *lines, partial_line = bytes(buffer).split(b"\n")
            buffer = bytearray(partial_line)
            yield lines
    if buffer:
        yield bytes(buffer).removesuffix(b"\n").split(b"\n")


def _number_lines(
    file_name: str, batches: Iterable[list[bytes]]
) -> Iterator[pa.RecordBatch]:
    first_line_no = 1
    for lines in batches:
        yield pa.record_batch(
            {
                "file_name": pa.repeat(file_name, len(lines)),
                "line_no": np.arange(first_line_no, first_line_no + len(lines)),
                "line": _to_string_array(lines),
            }
        )
        first_line_no += len(lines)


def _to_string_array(lines: list[bytes]) -> pa.Array:
    try:
        return pa.array(lines, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([line.decode(errors="replace") for line in lines])
