"""Read and write headerless, unquoted UTF-8 TSV files in database bulk-copy format."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.functions.cleaning import flatten_text
from forumlake.operators.frames import union_all
from forumlake.operators.ranking import row_in_partition
from forumlake.sources.archives import resolve_uri

# The bulk-copy null marker. Sanitized text has no backslashes, so it can't collide with this.
NULL = "\\N"

_BYTE_ORDER_MARK = "\ufeff"


def sanitize_strings(df: DataFrame, schema: StructType) -> DataFrame:
    """Make the schema's string columns safe to write without quotes or escapes."""
    string_columns = [
        field.name for field in schema if field.dataType.typeName() == "string"
    ]
    return df.withColumns({name: flatten_text(F.col(name)) for name in string_columns})


def tsv_line(columns: Iterable[str]) -> Column:
    """Concatenate columns into one TSV line. Strings must already be sanitized."""
    return F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL)) for c in columns]
    )


def write_tsv(sanitized_df: DataFrame, folder: str) -> None:
    """Write one line per row into a new folder."""
    sanitized_df.select(tsv_line(sanitized_df.columns)).write.text(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read TSV files, distinguishing null from `''`. A schema mismatch fails the job."""
    fields = F.col("fields")
    error = F.raise_error(
        F.concat_ws("\t", F.lit("This line doesn't fit the table:"), fields)
    )
    # The explode stops the optimizer from re-evaluating the split for each column.
    split_df = _read_lines(spark, folder).select(
        F.explode(F.array(F.split("value", "\t"))).alias("fields")
    )
    parsed_columns = [
        F.when(F.size(fields) != len(schema), error)
        .when(fields[i] != NULL, F.coalesce(fields[i].try_cast(field.dataType), error))
        .alias(field.name)
        for i, field in enumerate(schema)
    ]
    return split_df.select(parsed_columns)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines, restoring any U+FEFF (BOM) that Spark strips from the start of a file."""
    lines_df = spark.read.text(folder, lineSep="\n")
    bom_uris = _find_files_with_bom(spark, folder)
    if not bom_uris:
        return lines_df
    is_first_line = (F.col("_metadata.file_block_start") == 0) & (
        row_in_partition() == 0
    )
    restored = F.concat_ws("", F.when(is_first_line, _BYTE_ORDER_MARK), "value").alias(
        "value"
    )
    non_bom_df = lines_df.where(~F.col("_metadata.file_path").isin(bom_uris))
    bom_dfs = (
        spark.read.text(unquote(uri), lineSep="\n").select(restored) for uri in bom_uris
    )
    return union_all([non_bom_df, *bom_dfs])


def _find_files_with_bom(spark: SparkSession, folder: str) -> list[str]:
    """Return the URIs of the rare files that start with U+FEFF. The check runs on the executors."""

    @F.arrow_udf("boolean")
    def has_bom(uris: pa.Array) -> pa.Array:
        bom = _BYTE_ORDER_MARK.encode()
        return pa.array(
            [_read_first_bytes(uri, len(bom)) == bom for uri in uris.to_pylist()],
            "bool",
        )

    uris_df = spark.read.format("binaryFile").load(folder).select("_metadata.file_path")
    return [uri for (uri,) in uris_df.where(has_bom("file_path")).collect()]


def _read_first_bytes(uri: str, n_bytes: int) -> bytes:
    file_system, path = resolve_uri(uri)
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read(n_bytes)
