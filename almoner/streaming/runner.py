"""Helpers for reading a table's files as a stream and writing a stream to an idempotent sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from almoner.operators.aggregates import group_aggregate
from almoner.session import is_local_mode, session_settings
from almoner.sources.storage import Location
from almoner.sources.warehouse import STREAM_STATE, Warehouse

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest one, which could skip a file that is moved in late.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a file stream.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``; the stream runs until stopped. If unset,
            the stream processes all available files and stops, and the next run resumes from the checkpoint.
        max_batch_bytes: Approximate size limit per micro-batch. A batch always includes at least one file.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the batch size limit and accepts files of any age."""
        return spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge=_MAX_FILE_AGE
        )


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str, trigger_config: Pace
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream. The path may be a directory or a single file."""
    path = f"{data_dir}/{table}.parquet"
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{table}.parquet}}"
    return trigger_config.reader(spark).schema(schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this pre-aggregates before the shuffle, so heavily duplicated rows do not cause skew.
    Each batch has one timestamp, which is stable across replays; a row is new if seen with only one timestamp.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = group_aggregate(
        timestamped_df,
        stream_df.columns,
        is_new=F.min("batch_time") == F.max("batch_time"),
    )
    return flagged_df.where("is_new").select(stream_df.columns)


def run_stream(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace,
) -> None:
    """Send each micro-batch's new and updated rows to the sink, resuming from the checkpoint for ``name``.

    The sink must be idempotent: after a failure, the last batch is replayed with the same ID and rows.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    with session_settings(spark, _stream_settings(spark)):
        query = writer.option(
            "checkpointLocation", warehouse.path(STREAM_STATE, name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings, excluding any already set on the session."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, so Spark's default of 200 only adds overhead in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
