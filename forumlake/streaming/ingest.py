"""Watch for new dumps, load them as they arrive, and keep the warehouse's indexes up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET
from forumlake.ingest.loader import load
from forumlake.maintenance.compaction import compact
from forumlake.maintenance.upkeep import refresh_indexes
from forumlake.sources.archives import LINE_SCHEMA
from forumlake.sources.dumps import Dumps, is_table_path, source_file_name
from forumlake.storage.warehouse import Warehouse
from forumlake.streaming.job import StreamJob

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Downloads often keep their original mtime, and Spark would skip files a week behind the newest.
_MAX_FILE_AGE = "36500d"


class DumpWatcher(StreamJob):
    """Loads each batch of newly arrived dump files into a warehouse.

    The checkpoint only avoids rereading old files; the tables are the source of truth. Loads are
    idempotent because they skip existing keys, so a batch replayed after a crash adds only missing
    rows. A batch completes only once any lookup copies, search index and statistics have caught up
    with the tables' transaction logs, so a replay also finishes refreshing them.
    """

    def start(
        self,
        dump_path: str,
        warehouse: Warehouse,
        budget: int = DEFAULT_ERROR_BUDGET,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Watch a folder of dump files, or a `.parquet` table of dump lines.

        Files must appear atomically, so download them elsewhere and move them in. The error budget
        for bad lines is shared across all batches of this run.

        Args:
            compact_every: Compact small files every N batches. Replaced files written by this
                application are then deleted, so any query still reading them must be rerun.
        """
        stream_df, to_dumps = _read_dump_stream(self.spark, dump_path)

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal budget
            budget -= load(to_dumps(batch_df), warehouse, budget=budget).n_bad
            refresh_indexes(warehouse)
            if compact_every and (batch_id + 1) % compact_every == 0:
                compact(warehouse)

        return self._start(stream_df.writeStream.foreachBatch(load_batch))


def _read_dump_stream(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Callable[[DataFrame], Dumps]]:
    """Return a streaming DataFrame for `path` and a function that converts a batch to `Dumps`."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if is_table_path(path):
        return reader.schema(LINE_SCHEMA).parquet(path), Dumps.from_lines

    # Only file names are streamed, so collecting them uses no more memory than Spark's own listing.
    # The files then go through the regular batch reader, which supports large zstd windows.
    def open_files(batch_df: DataFrame) -> Dumps:
        file_names = [row.file_name for row in batch_df.collect()]
        return Dumps.in_folder(spark, path).where(F.col("file_name").isin(file_names))

    listing = reader.format("binaryFile").schema(_LISTING_SCHEMA).load(path)
    return listing.select(source_file_name()), open_files
