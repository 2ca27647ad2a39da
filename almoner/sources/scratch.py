"""Persist intermediate results to shared storage so that they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir`` and is deleted when the
application exits.
"""

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from almoner.functions.columns import alias_columns
from almoner.session import is_local_mode, session_settings
from almoner.sources.storage import Location

# Scratch data is unsorted, so min/max statistics would slow down writes without enabling data skipping.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Without concurrent writers, each task would first sort all its rows by partition, spilling to disk.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_temporary_locations: ContextVar[list[Location] | None] = ContextVar(
    "temporary_checkpoints", default=None
)

_writes_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
_write_settings: dict[SparkSession, ExitStack] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark creates its own subdirectory under the configured path, so compare against the parent.
        if current_dir is None or not Location(spark, configured_dir).is_same_as(
            current_dir.rpartition("/")[0]
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="almoner-")
        Location(spark, temp_dir).remove_on_exit()
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/almoner-{uuid.uuid4().hex}"
    location = Location(spark, path)
    location.create_folder()
    location.remove_on_exit()
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, which also pins its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    result = df.checkpoint()
    # Spark just created this directory for this checkpoint alone, so it is safe to clean up.
    _schedule_cleanup(
        Location(
            df.sparkSession,
            result._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
        )
    )
    return result


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and supports column and partition pruning."""
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    location = Location(spark, path)
    location.create_folder()
    _schedule_cleanup(location)
    with _concurrent_file_writers(spark) if partition_by else nullcontext():
        df.write.partitionBy(*partition_by).options(**_TABLE_OPTIONS).parquet(
            f"{path}/rows"
        )
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers. If writes overlap, the last to finish restores the session setting."""
    with _writes_lock:
        if not _running_writes[spark]:
            _write_settings[spark] = ExitStack()
            _write_settings[spark].enter_context(
                session_settings(spark, _CONCURRENT_WRITER_SETTINGS)
            )
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                _write_settings.pop(spark).close()


def _schedule_cleanup(location: Location) -> None:
    if (temp_locations := _temporary_locations.get()) is None:
        location.remove_on_exit()
    else:
        temp_locations.append(location)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the numeric aggregate metrics observed during the write."""
    # Use named metrics because an Observation object leaves the session unable to apply Spark ML models.
    name = f"measures_{uuid.uuid4().hex}"
    observed = df.observe(name, *alias_columns(metrics))
    checkpointed = checkpoint(observed)
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(name).json()
    )


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the checkpoints and scratch tables created in a block or decorated function when it exits.

    Intended for jobs that write out their results before the block ends.
    """
    temp_locations: list[Location] = []
    token = _temporary_locations.set(temp_locations)
    try:
        yield
    finally:
        _temporary_locations.reset(token)
        for location in temp_locations:
            location.remove()
