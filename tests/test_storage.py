from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from almoner.model.tables import DISTRICTS
from almoner.session import map_concurrently, session_settings
from almoner.sources import scratch
from almoner.sources.inputs import Inputs
from almoner.sources.warehouse import CORE, REPLACED, Warehouse
from tests.comparing import collect_sorted


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_version(spark.range(2), CORE, "t")
    with pytest.raises(Exception, match="stopped halfway"):
        warehouse.write_version(
            spark.range(9).where(
                F.assert_true(F.col("id") < 8, "stopped halfway").isNull()
            ),
            CORE,
            "t",
        )
    assert collect_sorted(warehouse.read_version(CORE, "t")) == [(0,), (1,)]

    warehouse.write_version(spark.range(1), CORE, "t")
    assert collect_sorted(warehouse.read_version(CORE, "t")) == [(0,)]


def test_tables_are_replaced_only_after_all_writes_succeed_and_old_versions_are_archived(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_tables(
        {"a": lambda: spark.range(1), "b": lambda: spark.range(1)}, CORE
    )
    failing_df = spark.range(9).where(
        F.assert_true(F.col("id") < 8, "stopped halfway").isNull()
    )
    with pytest.raises(Exception, match="stopped halfway"):
        warehouse.write_tables(
            {"a": lambda: spark.range(2), "b": lambda: failing_df}, CORE
        )
    assert {
        name: collect_sorted(df) for name, df in warehouse.read_layer(CORE).items()
    } == {"a": [(0,)], "b": [(0,)]}

    assert collect_sorted(
        warehouse.write_table(
            warehouse.read_table(CORE, "a").selectExpr("id + 5"), CORE, "a"
        )
    ) == [(5,)]
    assert collect_sorted(warehouse.read_table(REPLACED, f"{CORE}/a/*")) == [(0,)]


def test_partitioned_write_overwrites_all_partitions_and_adds_success_marker_regardless_of_config(
    shuffling, tmp_path
):
    shuffling.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    shuffling.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    warehouse = Warehouse(shuffling, str(tmp_path))
    for row_count in (3, 1):
        stored_df = warehouse.write_table(
            shuffling.range(row_count).withColumn("part", F.col("id")),
            CORE,
            "t",
            ["part"],
        )
    assert collect_sorted(stored_df) == [(0, 0)]
    assert (tmp_path / CORE / "t" / "_SUCCESS").exists()


def test_temporary_checkpoints_removes_only_checkpoints_created_in_its_scope(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    outer_df = scratch.checkpoint(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.temporary_checkpoints():
        df, metrics = scratch.checkpoint_with_metrics(spark.range(5), total=F.sum("id"))
        map_concurrently(spark, scratch.checkpoint, [df, df])
        assert (df.count(), metrics) == (5, {"total": 10})
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 3
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_value_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    session = spark.newSession()
    session.conf.set("test.was_set", "before")
    with pytest.raises(RuntimeError), session_settings(
        session, {"test.was_set": "during", "test.was_unset": "during"}
    ):
        raise RuntimeError
    assert (
        session.conf.get("test.was_set"),
        session.conf.get("test.was_unset", None),
    ) == ("before", None)


def test_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="beneficiary_register"):
        Inputs(spark, str(tmp_path)).register()
    with pytest.raises(FileNotFoundError, match="district_summary"):
        Inputs(spark, str(tmp_path)).staged(DISTRICTS)
