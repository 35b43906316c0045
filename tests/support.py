"""Test data builders, assertions and inspection helpers. All sample data is synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlake.sources.archives import LINE_SCHEMA
from forumlake.sources.dumps import Dumps
from forumlake.sources.snapshot import SCHEMAS
from forumlake.storage import files
from forumlake.tables import BOOLEAN, COMMENT, DOUBLE, LONG, STRING, SUBMISSION, Table

# 2022-01-01 00:00 UTC.
NEW_YEAR = 1_640_995_200
DAY = 86_400

_DEFAULTS_BY_TYPE = {STRING: "", LONG: 0, DOUBLE: 0.0, BOOLEAN: False}


def comment(id: str, **values) -> dict:
    defaults = ["hello", "s1", "s1", "pets", "ann", 1, NEW_YEAR]
    return dict(zip(COMMENT.columns, [id, *defaults], strict=True)) | values


def submission(id: str | None, **values) -> dict:
    defaults = {
        name: _DEFAULTS_BY_TYPE[dtype] for name, dtype in SUBMISSION.columns.items()
    }
    return defaults | {"id": id, "subreddit": "pets", "created_utc": NEW_YEAR} | values


def json_record(id, **values) -> str:
    return json.dumps({"id": id, **values})


def arrow_table(rows, schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_comments_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, rows, COMMENT.schema)


def number_lines(dumps: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, n, line)
        for name, lines in dumps.items()
        for n, line in enumerate(lines, 1)
    ]


def make_dumps(spark, dumps: dict[str, list[str]]) -> Dumps:
    return Dumps.from_lines(make_df(spark, number_lines(dumps)[::-1], LINE_SCHEMA))


def append_parquet_file(folder: Path, rows, schema: StructType | str) -> None:
    """Add one Parquet file to a folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def zstd_frame(data: bytes, window_log: int = 31) -> bytes:
    """Compress as a stream of unknown size so that the frame header declares the window size."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=window_log
    )
    stream = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return stream.compress(data) + stream.flush()


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by value for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def assert_rows(df: DataFrame, expected) -> None:
    assert row_counts(df) == Counter(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_commit(table: Table, after: int = 0):
    """Interrupt a write to the table after its data files are written but before it commits."""
    original_publish = files.publish
    commit_counter = count()

    def publish_or_fail(spark, source: str, destination: str) -> None:
        if (
            re.search(rf"/{table.name}/\d+/_log/", destination)
            and next(commit_counter) == after
        ):
            raise InterruptedError("stopped for the test")
        original_publish(spark, source, destination)

    with patch.object(files, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_table_folder(warehouse, table: Table) -> Path:
    return Path(warehouse.folder(table).removeprefix("file:"))


def get_table_files(warehouse, table: Table) -> set[Path]:
    return {
        get_table_folder(warehouse, table) / file.path
        for file in warehouse.manifest(table).files
    }


@contextmanager
def unreadable(paths):
    """Temporarily corrupt files so that any scan of them inside the block fails."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a relative tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if not ordered:
        sortable_fields = [f for f in actual.schema if not pa.types.is_list(f.type)]
        floats_last = sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            values = [None if v is None else pytest.approx(v, rel=1e-9) for v in values]
        assert actual[field.name].to_pylist() == values, field.name


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose output includes the column."""

    def count_in_subtree(node) -> int:
        children = node.children()
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().initialPlan())
