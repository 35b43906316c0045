"""Tests for atomic commits and file pruning in key lookups."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.ingest.loader import load
from forumlake.operators.keys import exclude_stored_keys
from forumlake.storage import key_ranges
from forumlake.storage.row_changes import delete_where
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, SUBREDDIT
from tests import support
from tests.support import (
    assert_rows,
    comment,
    make_comments_df,
    get_table_files,
    make_df,
    get_executed_plan,
    unreadable,
)
from tests.test_warehouse import assert_ids, make_comments_with_ids


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with no catalog entries to simulate a separate application."""
    database = f"other_{random.getrandbits(40)}"
    return Warehouse(warehouse.spark.newSession(), warehouse.root, database=database)


def read_from_catalog(warehouse: Warehouse, table=COMMENT):
    return warehouse.spark.table(warehouse.sql_name(table))


def make_keys_df(spark, ids):
    return make_df(spark, [(id,) for id in ids], "id string")


def to_base36_ids(numbers) -> list[str]:
    return [np.base_repr(number, 36).lower() for number in numbers]


def test_uncommitted_files_from_interrupted_append_are_ignored(spark, warehouse):
    warehouse.replace(COMMENT, make_comments_with_ids(spark, "a"))
    with support.stop_at_commit(COMMENT):
        warehouse.append(COMMENT, make_comments_with_ids(spark, "b"))
    assert (
        len(list(support.get_table_folder(warehouse, COMMENT).glob("*.parquet"))) == 2
    )
    assert_ids(read_from_catalog(reopen_warehouse(warehouse)), "a")
    warehouse.append(COMMENT, make_comments_with_ids(spark, "c"))
    assert_ids(read_from_catalog(warehouse), "ac")
    assert_ids(read_from_catalog(reopen_warehouse(warehouse)), "ac")


def test_table_version_without_commit_log_is_readable_and_writable(spark, tmp_path):
    folder = tmp_path / "comment" / "000001"
    make_comments_with_ids(spark, "ab").repartition(2).write.parquet(str(folder))
    (folder / "_properties.json").write_text(json.dumps({"buckets": None}))
    folder.with_suffix(".ready").touch()
    warehouse = Warehouse(spark, str(tmp_path))
    assert_ids(
        warehouse.insert_absent(COMMENT, make_comments_with_ids(spark, "bc")), "c"
    )
    assert_ids(warehouse.fetch(COMMENT, make_keys_df(spark, "a")), "a")
    delete_where(warehouse, COMMENT, F.col("id") == "b")
    assert_ids(read_from_catalog(reopen_warehouse(warehouse)), "ac")


def test_incremental_load_prunes_files_and_skips_existing_keys(
    spark, warehouse, no_broadcast
):
    # The IDs grow from two digits to three, so lexicographic and chronological order differ.
    rows = [
        comment(id, score=n // 200)
        for n, id in enumerate(to_base36_ids(range(100, 2_500)))
    ]
    warehouse.replace(
        COMMENT, make_comments_df(spark, *rows).repartitionByRange(12, "score")
    )
    files = sorted(get_table_files(warehouse, COMMENT))
    existing_ids = to_base36_ids([1_295, 1_296])
    new_ids = to_base36_ids(range(2_500, 2_700))
    dumps = support.make_dumps(
        spark,
        {"RC_2023-01": [support.json_record(id) for id in existing_ids + new_ids]},
    )
    assert len(files) == 12
    with unreadable(set(files) - {files[5]}):
        assert_ids(load(dumps, warehouse, [COMMENT]).inserted[COMMENT], new_ids)
        assert load(dumps, warehouse, [COMMENT]).inserted[COMMENT].isEmpty()
    assert_ids(warehouse.read(COMMENT), to_base36_ids(range(100, 2_700)))


@pytest.mark.parametrize("layout", [{"buckets": 8}, {"sort_by_key": True}])
def test_random_id_lookup_reads_at_most_one_file_per_load(
    spark, tmp_path, no_broadcast, layout
):
    rng = random.Random(3)
    ids = [f"{rng.getrandbits(32):08x}" for _ in range(1_000)]
    ids += ["", " ", "a\0", "é", "￿", "😀", "x" * 40, "x" * 40 + "y", "it's"]
    warehouse = Warehouse(spark, str(tmp_path), **layout)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.replace(COMMENT, make_comments_with_ids(spark, ids[::2]))
        Warehouse(spark, str(tmp_path)).append(
            COMMENT, make_comments_with_ids(spark, ids[1::2])
        )
    files = warehouse.manifest(COMMENT).files
    assert len(files) == 16

    candidate_files, _ = key_ranges.prune_files_by_keys(
        files, make_keys_df(spark, ids[7:8]), layout.get("buckets")
    )
    assert 1 <= len(candidate_files) <= 2
    folder = support.get_table_folder(warehouse, COMMENT)
    with unreadable(
        folder / file.path for file in files if file not in candidate_files
    ):
        fetched_df = warehouse.fetch(
            COMMENT, make_keys_df(spark, [ids[7], ids[7], None])
        )
        assert_ids(fetched_df, ids[7:8])
        assert f"EqualTo(id,{ids[7]})" in get_executed_plan(fetched_df)
    for lookup_ids in (ids[-9:], ids[::5], []):
        missing_ids = [f"{id}?" for id in lookup_ids]
        assert_ids(
            warehouse.fetch(COMMENT, make_keys_df(spark, lookup_ids + missing_ids)),
            lookup_ids,
        )


def test_file_pruning_preserves_bucketing(spark, tmp_path, no_broadcast):
    warehouse = Warehouse(spark, str(tmp_path), buckets=8)
    warehouse.replace(
        COMMENT, make_comments_with_ids(spark, to_base36_ids(range(2_000, 2_200)))
    )
    old_files = get_table_files(warehouse, COMMENT)
    warehouse.append(
        COMMENT, make_comments_with_ids(spark, to_base36_ids(range(2_200, 2_400)))
    )
    incoming_df = make_comments_with_ids(spark, to_base36_ids(range(2_300, 2_500)))
    new_df = exclude_stored_keys(
        incoming_df, warehouse.read_around(COMMENT, incoming_df), "id"
    )
    assert get_executed_plan(new_df).count("Exchange") == 1
    with unreadable(old_files):
        assert_ids(new_df, to_base36_ids(range(2_400, 2_500)))


def test_fetch_falls_back_to_full_scan_without_key_ranges(spark, warehouse):
    rows = [("pets", None, 1, None), ("cars", None, 2, None)]
    warehouse.replace(SUBREDDIT, make_df(spark, rows, SUBREDDIT.schema))
    assert_rows(
        warehouse.fetch(SUBREDDIT, make_df(spark, [("cars",)], "name string")), rows[1:]
    )
