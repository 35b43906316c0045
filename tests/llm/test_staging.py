from __future__ import annotations

import pytest

from forumlake.llm import staging
from tests.llm.corpus import make_docs_df
from tests.support import assert_rows, make_df, get_executed_plan


@pytest.mark.parametrize("most_keys", [2, 4])
def test_keys_are_broadcast_only_within_threshold(
    spark, no_broadcast, monkeypatch, most_keys
):
    monkeypatch.setattr(staging, "_MOST_BROADCAST_KEYS", most_keys)
    docs_df = make_docs_df(spark, "abc")
    ids_df = make_df(spark, [(0,), (2,), (2,), (None,)], "doc_id long")
    filtered_df = staging.filter_by_doc_ids(docs_df, ids_df)
    assert ("Broadcast" in get_executed_plan(filtered_df)) == (most_keys == 4)
    assert_rows(filtered_df.select("text"), "ac")
    prefiltered_df = staging.prefilter_for_join(docs_df, ids_df, "doc_id")
    assert_rows(prefiltered_df.select("text"), "ac" if most_keys == 4 else "abc")


def test_overlapping_jobs_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(staging._SHUFFLE_CLEANUP_KEY)
    first, second = (staging.prompt_shuffle_cleanup(spark) for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_KEY) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_KEY) == original_value == "false"
