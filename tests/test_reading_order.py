"""Threads are stored in reading order with a single shuffle of the text column."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq

from forumlake.analytics.reading_order import store_threads
from forumlake.tables import SUBMISSION, THREAD_ENTRY
from tests.support import (
    assert_rows,
    comment,
    make_comments_df,
    get_table_files,
    make_df,
    settings,
    count_shuffles,
    submission,
)


def test_text_is_shuffled_once_and_threads_can_span_files(
    spark, warehouse, no_broadcast
):
    unicode_id = "2:é/😀"
    comments = make_comments_df(
        spark,
        *(comment(f"c{n}", score=n, text=f"t{n}") for n in range(60)),
        comment("/1:a", submission_id=unicode_id, parent_id=unicode_id),
        comment("", submission_id=unicode_id, parent_id="/1:a", text=None),
    )
    submissions = make_df(spark, [submission("s1", title="T")], SUBMISSION.schema)
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(
            warehouse, "replace_all", wraps=warehouse.replace_all
        ) as replace_all,
    ):
        stored_df = store_threads(comments, submissions, warehouse)

    assert_rows(
        stored_df.select("submission_id", "position", "indent", "id", "text", "title"),
        [
            *(("s1", 60 - n, 0, f"c{n}", f"t{n}", "T") for n in range(60)),
            (unicode_id, 1, 0, "/1:a", "hello", None),
            (unicode_id, 2, 1, "", None, None),
        ],
    )
    assert len(get_table_files(warehouse, THREAD_ENTRY)) > 2
    for file in get_table_files(warehouse, THREAD_ENTRY):
        entries = pq.ParquetFile(file).read()
        assert entries == entries.sort_by(
            [(name, "ascending") for name in THREAD_ENTRY.sorted_by]
        )
    assert count_shuffles(replace_all.call_args.args[0][THREAD_ENTRY], "text") == 1
