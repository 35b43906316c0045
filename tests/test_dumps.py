"""Tests for reading dump files. The corrupt archives are synthetic."""

from __future__ import annotations

import io
import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forumlake.plans.decoding.jobs import archive_sizes, unpack_dump_archives
from forumlake.plans.defaults import PARTITIONED_SUBREDDITS
from forumlake.plans.exporting.jobs import extract_subreddit_dumps
from forumlake.plans.plain_sql import load_reference_sql
from forumlake.sources import archives
from forumlake.sources.dumps import Dumps, is_dump_file
from tests import support
from tests.support import assert_rows, make_df, number_lines, zstd_frame

LINES = ["first\r", "", "with \u2028 and \x85 and \r inside", "  é猫🙂  ", "last"]
TEXT = "\n".join(LINES).encode()
FRAME = zstd_frame(TEXT)
SKIPPABLE_FRAME = bytes.fromhex("502a4d1802000000") + b"hi"


def make_archives_df(spark, files: dict[str, bytes]):
    return make_df(spark, files.items(), "file_name string, content binary")


def lines_in_order(dumps: Dumps) -> dict[str, list[str]]:
    lines_by_file = {}
    for name, _, line in sorted(dumps.lines().collect()):
        lines_by_file.setdefault(name, []).append(line)
    return lines_by_file


@pytest.fixture(scope="module")
def sample_bytes(data_dir) -> dict[str, tuple[bytes, bytes]]:
    """Map each sample archive's name to its raw bytes and its content decompressed in memory."""
    files = {}
    for row in pq.read_table(f"{data_dir}/dump_archives.parquet").to_pylist():
        stream = io.BytesIO(row["content"])
        if row["file_name"].endswith(".zst"):
            decompressor = zstandard.ZstdDecompressor(max_window_size=2**31)
            stream = io.BufferedReader(
                decompressor.stream_reader(stream, read_across_frames=True)
            )
        files[row["file_name"]] = row["content"], stream.read()
    return files


@pytest.fixture(scope="module")
def sample_files(sample_bytes) -> dict[str, list[str]]:
    return {
        name: [line.decode().removesuffix("\n") for line in io.BytesIO(text)]
        for name, (_, text) in sample_bytes.items()
    }


def test_compression_and_framing_preserve_lines(spark):
    assert zstandard.get_frame_parameters(FRAME).window_size == 2**31
    mid_char_offset = TEXT.index("猫".encode()) + 1
    head = TEXT[:mid_char_offset]
    tail = TEXT[mid_char_offset:]
    equivalent_files = {
        "plain": TEXT,
        "final_lf": TEXT + b"\n",
        "sized.zst": zstandard.compress(TEXT),
        "wide.zst": zstd_frame(TEXT + b"\n"),
        "frames.zst": zstd_frame(head)
        + SKIPPABLE_FRAME
        + zstd_frame(b"")
        + zstd_frame(tail, 20),
    }
    edge_cases = {
        "void": b"",
        "void.zst": b"",
        "empty.zst": zstd_frame(b""),
        "lf": b"\n",
        "x": b"\xff",
    }
    expected = dict.fromkeys(equivalent_files, LINES) | {"lf": [""], "x": ["\ufffd"]}
    assert_rows(
        archives.read_archive_lines(
            make_archives_df(spark, equivalent_files | edge_cases)
        ),
        number_lines(expected),
    )


@pytest.mark.parametrize(
    "content",
    [FRAME[:-4], FRAME + FRAME[:3], FRAME + b"junk!", TEXT],
    ids=["cut short", "second frame cut short", "trailing junk", "not compressed"],
)
def test_corrupt_archive_fails_job(spark, content):
    with pytest.raises(PythonException, match="RC_2022-01.zst is damaged"):
        archives.read_archive_lines(
            make_archives_df(spark, {"RC_2022-01.zst": content})
        ).collect()


def test_large_archive_is_decompressed_in_bounded_memory():
    megabyte = b"".join(b"%1023d\n" % n for n in range(1_024))
    batch = pa.record_batch(
        {"file_name": ["big.zst"], "content": [zstd_frame(megabyte, 20) * 500]}
    )
    tracemalloc.start()
    last_line_numbers = [
        lines["line_no"][-1].as_py()
        for lines in archives._read_line_batches([batch], 1)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_line_numbers[-1] == 500 * 1_024
    assert peak_bytes < 40 << 20


def test_large_archive_lines_are_repartitioned_for_parsing(spark):
    text = "\n".join(
        random.Random(n).randbytes(8).hex() for n in range(20_000)
    ).encode()
    archives_df = make_archives_df(spark, {"big.zst": zstd_frame(text), "small": b"x"})
    lines_df = Dumps.from_archives(archives_df).lines()
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_partition = support.row_counts(lines_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 20_001
    assert max(rows_per_partition.values()) <= 6_000


def test_reads_folder_with_special_characters_in_file_names(spark, tmp_path):
    folder = tmp_path / "RS_old dumps"
    folder.mkdir()
    files = {
        "RC_2022-01 a+b%20": TEXT,
        "RC_2022-02 é+%20.zst": FRAME,
        "RS_2022-01": TEXT,
    }
    for name, content in (files | {"other.zst": b"never opened"}).items():
        (folder / name).write_bytes(content)

    dumps = Dumps.at(spark, str(folder))
    assert lines_in_order(dumps.where(is_dump_file())) == dict.fromkeys(files, LINES)
    assert dumps.months() == ["2022-01", "2022-02"]
    assert list(lines_in_order(dumps.of_month("2022-02"))) == ["RC_2022-02 é+%20.zst"]
    assert lines_in_order(dumps.of_month("2022-0")) == {}


def test_uncompressed_file_preserves_line_order_across_splits(spark, tmp_path):
    lines = [str(n) if n % 3 else "" for n in range(3_000)] + ["end"]
    (tmp_path / "RC_2022-01").write_text("\n".join(lines))
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert lines_in_order(Dumps.at(spark, str(tmp_path))) == {"RC_2022-01": lines}


def test_sample_archives_match_in_memory_decompression(
    spark, data_dir, sample_bytes, sample_files
):
    assert_rows(unpack_dump_archives(spark, data_dir), number_lines(sample_files))
    assert_rows(
        archive_sizes(spark, data_dir),
        [
            (name, len(compressed), len(sample_files[name]), len(text))
            for name, (compressed, text) in sample_bytes.items()
            if name.endswith(".zst")
        ],
    )


def test_subreddit_extracts_match_reference_sql(spark, data_dir, sample_files):
    connection = support.connect_duckdb(data_dir)
    lines = support.arrow_table(number_lines(sample_files), archives.LINE_SCHEMA)
    connection.from_arrow(lines).create_view("dump_lines")
    expected = []
    for kind in ("comment", "submission"):
        valid_records = connection.sql(load_reference_sql(f"normalize_{kind}s"))
        locations = sorted(
            valid_records.select("file_name, line_no, subreddit").fetchall()
        )
        for subreddit in PARTITIONED_SUBREDDITS:
            subreddit_lines = [
                sample_files[file][n - 1]
                for file, n, name in locations
                if name == subreddit
            ]
            expected += [
                (subreddit, kind, *entry) for entry in enumerate(subreddit_lines, 1)
            ]
    assert expected
    assert_rows(extract_subreddit_dumps(spark, data_dir), expected)
