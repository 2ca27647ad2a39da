"""A merge-on-read table that supports streaming upserts on plain Parquet."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from almoner.sources.storage import Location, list_committed_dirs
from almoner.sources.warehouse import LIVE, Warehouse
from almoner.streaming.runner import Pace, run_stream

Combine = Callable[[DataFrame], DataFrame]

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED_CHANGES = "merged"
_SNAPSHOT_CHANGE_RATIO = 0.5


class RunningTable:
    """Maintains the result of ``combine`` over all rows received, applying each batch exactly once.

    ``combine`` reduces rows to one per key, by summing them or keeping the latest. It must be associative:
    combining partial results must give the same output as combining all their inputs at once.

    Each batch writes only its own combined rows, as a delta in a directory named after its batch ID. If a read would
    span more than ``max_parts`` directories, the batch compacts them instead: into a new snapshot once the deltas
    reach half the current snapshot's size, otherwise into a single delta. This bounds write amplification.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, combine: Combine, max_parts: int = 16
    ):
        self._warehouse = warehouse
        self._name = name
        self._path = warehouse.path(LIVE, name)
        self._combine = combine
        self._max_parts = max_parts
        self._written: set[str] = set()

    def follow(self, stream_df: DataFrame, trigger_config: Pace) -> DataFrame:
        """Upsert every micro-batch of a stream and return the table as of the end of the stream."""
        run_stream(stream_df, self.upsert, self._warehouse, self._name, trigger_config)
        if not self._parts():
            return self._combine(
                self._warehouse.spark.createDataFrame([], stream_df.schema)
            )
        return self.read()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table, replacing any previous attempt at the same batch."""
        prefix = f"{batch_id:012d}"
        changes_df = self._combine(batch_df)
        prior_parts = self._parts(before=prefix)
        if len(prior_parts) < self._max_parts:
            self._write(
                changes_df, f"{prefix}-{_CHANGES if prior_parts else _SNAPSHOT}"
            )
            return
        snapshot_size, *delta_sizes = (
            Location(self._warehouse.spark, f"{self._path}/{part}").size()
            for part in prior_parts
        )
        keep_snapshot = (
            delta_sizes and sum(delta_sizes) < _SNAPSHOT_CHANGE_RATIO * snapshot_size
        )
        parts_to_compact, part_type = (
            (prior_parts[1:], _MERGED_CHANGES)
            if keep_snapshot
            else (prior_parts, _SNAPSHOT)
        )
        self._write(
            self._combine(changes_df.unionByName(self._read(parts_to_compact))),
            f"{prefix}-{part_type}",
        )
        self._remove_own_parts(but={*prior_parts, f"{prefix}-{part_type}"})

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Can be called while the stream is running."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"No batch has reached {self._path} yet.")
        return self._combine(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def _parts(self, before: str | None = None) -> list[str]:
        """Return the directory names of the latest committed snapshot and the deltas after it."""
        parts: list[str] = []
        for part_dir in list_committed_dirs(self._warehouse.spark, f"{self._path}/*"):
            name = part_dir.rpartition("/")[2]
            if before is None or name < before:
                retained_by_type = {
                    _SNAPSHOT: [],
                    _MERGED_CHANGES: parts[:1],
                    _CHANGES: parts,
                }
                parts = [*retained_by_type[name.partition("-")[2]], name]
        return parts

    def _read(self, parts: list[str]) -> DataFrame:
        return self._warehouse.spark.read.parquet(
            *[f"{self._path}/{part}" for part in parts]
        )

    def _write(self, df: DataFrame, part: str) -> None:
        self._warehouse.write_table(df, LIVE, f"{self._name}/{part}")
        self._written.add(part)

    def _remove_own_parts(self, but: set[str]) -> None:
        """Delete this run's parts except those in ``but``. Just-compacted parts are kept for replays and readers."""
        for part in self._written - but:
            Location(self._warehouse.spark, f"{self._path}/{part}").remove()
            self._written.remove(part)
