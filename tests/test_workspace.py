"""A job's private warehouse avoids unnecessary shuffles and I/O when loading data."""

from __future__ import annotations

import pyarrow.parquet as pq

from forumlake.maintenance.layout import cluster_copies, update_copies
from forumlake.plans.workspace import create_warehouse
from forumlake.sources.snapshot import Snapshot
from forumlake.tables import COMMENT, COMMENT_BY_AUTHOR
from tests.support import arrow_table, comment, make_comments_df, get_table_files


def test_tables_are_bucketed_only_when_load_count_justifies_it(
    spark, tmp_path, no_broadcast
):
    pq.write_table(
        arrow_table([comment("a")], COMMENT.schema), tmp_path / "forum_comments.parquet"
    )
    snapshot = Snapshot(spark, str(tmp_path))
    assert (
        create_warehouse(snapshot, COMMENT, n_loads=3).properties(COMMENT)["buckets"]
        is None
    )
    assert (
        create_warehouse(snapshot, COMMENT, n_loads=24).properties(COMMENT)["buckets"]
        == 8
    )


def test_lookup_copy_and_its_updates_use_zstd_compression(spark, warehouse):
    stored_df = warehouse.replace(COMMENT, make_comments_df(spark, comment("a")))
    cluster_copies({COMMENT: stored_df}, warehouse, [COMMENT_BY_AUTHOR])
    warehouse.append(COMMENT, make_comments_df(spark, comment("b")))
    update_copies(warehouse)
    footers = [
        pq.ParquetFile(file).metadata
        for file in get_table_files(warehouse, COMMENT_BY_AUTHOR)
    ]
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert codecs == ["ZSTD", "ZSTD"]
