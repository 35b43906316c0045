from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forumlake.operators.keys import exclude_stored_keys
from forumlake.storage import scratch
from forumlake.storage.warehouse import MissingTableError, Warehouse
from forumlake.tables import COMMENT, SUBMISSION
from tests.support import assert_rows, comment, make_comments_df, get_executed_plan


def make_comments_with_ids(spark, ids):
    return make_comments_df(spark, *map(comment, ids))


def assert_ids(df, expected_ids) -> None:
    assert_rows(df.select("id"), expected_ids)


def test_create_preserves_existing_rows_and_appends_return_inserted_rows(
    spark, warehouse
):
    warehouse.create(COMMENT)
    assert_ids(warehouse.append(COMMENT, make_comments_with_ids(spark, "ab")), "ab")
    warehouse.create(COMMENT, SUBMISSION)
    assert_ids(
        warehouse.insert_absent(COMMENT, make_comments_with_ids(spark, "bc")), "c"
    )
    assert_ids(spark.sql(f"SELECT * FROM {warehouse.sql_name(COMMENT)}"), "abc")
    assert warehouse.read(SUBMISSION).schema == SUBMISSION.schema


def test_truncate_and_drop_persist_across_catalogs_and_keep_data_files(
    spark, warehouse, tmp_path
):
    warehouse.replace(COMMENT, make_comments_with_ids(spark, "ab"))
    files = set(tmp_path.rglob("*.parquet"))
    warehouse.truncate(COMMENT)
    assert_ids(
        Warehouse(spark, warehouse.root, database="after_truncate").read(COMMENT), ""
    )

    warehouse.append(COMMENT, make_comments_with_ids(spark, "c"))
    warehouse.drop(COMMENT)
    assert not spark.catalog.tableExists(warehouse.sql_name(COMMENT))
    with pytest.raises(MissingTableError):
        Warehouse(spark, warehouse.root, database="after_drop").read(COMMENT)

    warehouse.create(COMMENT)
    assert_ids(warehouse.read(COMMENT), "")
    assert files <= set(tmp_path.rglob("*.parquet"))
    assert [Path(folder).name for folder in warehouse.superseded_folders()] == [
        "000001",
        "000002",
    ]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    original_df = warehouse.replace(COMMENT, make_comments_with_ids(spark, "ab"))
    failing_df = original_df.withColumn(
        "text", F.when(F.col("id") == "b", F.raise_error(F.lit("stop")))
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        warehouse.replace(COMMENT, failing_df)
    assert_ids(warehouse.read(COMMENT), "ab")
    assert_ids(
        Warehouse(spark, warehouse.root, database="after_failure").read(COMMENT), "ab"
    )
    assert_ids(warehouse.replace(COMMENT, original_df.where("id = 'a'")), "a")


def test_version_committed_by_another_session_is_visible(spark, warehouse):
    warehouse.replace(COMMENT, make_comments_with_ids(spark, "a"))
    other_warehouse = Warehouse(spark, warehouse.root, database="other_session")
    other_warehouse.replace(COMMENT, make_comments_with_ids(spark, "b"))
    warehouse.append(COMMENT, make_comments_with_ids(spark, "c"))
    assert_ids(warehouse.read(COMMENT), "bc")
    assert_ids(other_warehouse.read(COMMENT), "bc")


def test_drop_raises_and_preserves_managed_table_with_same_name(spark, warehouse):
    make_comments_with_ids(spark, "a").write.saveAsTable(warehouse.sql_name(COMMENT))
    with pytest.raises(FileExistsError, match="another database"):
        warehouse.drop(COMMENT)
    assert_ids(spark.table(warehouse.sql_name(COMMENT)), "a")


def test_bucketing_avoids_shuffling_stored_keys(spark, tmp_path, no_broadcast):
    Warehouse(spark, str(tmp_path), buckets=8).create(COMMENT)
    stored_df = Warehouse(spark, str(tmp_path)).replace(
        COMMENT, make_comments_with_ids(spark, "abcdef")
    )
    new_df = exclude_stored_keys(make_comments_with_ids(spark, "fg"), stored_df, "id")
    assert get_executed_plan(new_df).count("Exchange") == 1
    assert "Bucketed: true" in get_executed_plan(new_df)
    assert_ids(new_df, "g")


def test_scratch_folder_uses_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "precious").write_text("keep")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch.temporary_folder(session, "work") as folder:
        assert_ids(
            scratch.materialize(make_comments_with_ids(session, "a"), f"{folder}/rows"),
            "a",
        )
        assert Path(folder).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_path(session, "work")
