"""Repair stored rows, and keep derived data in sync with the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumlake.functions.times import has_time, known_time
from forumlake.maintenance.layout import update_copies
from forumlake.maintenance.planning import update_statistics
from forumlake.operators.joins import prefilter_by_keys
from forumlake.operators.keys import first_per_key
from forumlake.search.index import SearchIndex
from forumlake.session import map_concurrently
from forumlake.sources.dumps import DUMP_ORDER, Dumps
from forumlake.sources.records import COMMENTS, read_records
from forumlake.storage.row_changes import update_rows
from forumlake.storage.scratch import materialize
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, POSTING


def refresh_indexes(warehouse: Warehouse) -> None:
    """Refresh the lookup copies, the search index and the statistics, where they exist."""
    updates = (update_copies, _update_search_index, update_statistics)
    map_concurrently(warehouse.spark, lambda update: update(warehouse), updates)


def repair_times(dumps: Dumps, warehouse: Warehouse) -> DataFrame:
    """Backfill missing comment timestamps with each comment's first valid timestamp in the dumps.

    Returns the repaired comments' `(id, created_utc)`. Only affected files are rewritten, in the
    table and in each copy. The search index doesn't depend on timestamps, so it isn't rewritten.
    """
    undated_ids = materialize(
        warehouse.read(COMMENT).where(known_time().isNull()).select("id")
    )
    source_times = (
        read_records(dumps, COMMENTS)
        .where(has_time())
        .select("id", "created_utc", *DUMP_ORDER)
    )
    first_times = first_per_key(
        prefilter_by_keys(source_times, undated_ids), "id", DUMP_ORDER
    )
    repairs = materialize(
        first_times.select("id", "created_utc").join(undated_ids, "id", "left_semi")
    )
    update_rows(warehouse, COMMENT, repairs)
    refresh_indexes(warehouse)
    return repairs


def _update_search_index(warehouse: Warehouse) -> None:
    if warehouse.exists(POSTING):
        SearchIndex(warehouse).refresh()
