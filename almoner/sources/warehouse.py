"""Warehouse storage: Parquet tables under ``<root>/<layer>/<name>`` and a short JSON run report per job."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from almoner.session import map_concurrently
from almoner.sources.scratch import create_scratch_dir
from almoner.sources.storage import Location, list_committed_dirs

RAW = "raw"
CORE = "core"
AUDIT = "audit"
VIEWS = "rpt"
QUARANTINE = "quarantine"
MODELS = "models"
LIVE = "live"
STREAM_STATE = "stream_state"
INCOMING = "incoming"
REPLACED = "replaced"

_REGISTER_LOG = "register_log"
# Always write the _SUCCESS marker, regardless of session config: it distinguishes committed from interrupted writes.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_log = logging.getLogger(__name__)


class Warehouse:
    """The output directory for jobs. Defaults to a new scratch directory if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table in the given layer."""
        return f"{self.root}/{layer}/{name}"

    def read_table(self, layer: str, name: str) -> DataFrame:
        """Read a table from the given layer."""
        return self._read_path(self.path(layer, name))

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's committed tables by name, using the latest version of each versioned table."""
        unversioned, versioned = (
            list_committed_dirs(self.spark, self.path(layer, pattern))
            for pattern in ("*", "*/version-*")
        )
        paths = {path.split("/")[-1]: path for path in unversioned} | {
            path.split("/")[-2]: path for path in versioned
        }
        return dict(
            zip(
                paths,
                map_concurrently(self.spark, self._read_path, paths.values()),
                strict=True,
            )
        )

    def _read_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def write_table(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files.

        An existing table of that name stays in place until the write completes and is then moved to ``replaced/``.
        """
        return self._prepare(df, layer, name, partition_by)()

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]], layer: str
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently. Existing tables are replaced only after all writes complete."""
        commits = map_concurrently(
            self.spark,
            lambda name: self._prepare(builders[name](), layer, name),
            builders,
        )
        return {name: commit() for name, commit in zip(builders, commits, strict=True)}

    def _prepare(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> Callable[[], DataFrame]:
        """Write a table, to a staging path if the target exists, and return a callback that commits it."""
        path = self.path(layer, name)
        run_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        target = Location(self.spark, path)
        write_path = self.path(INCOMING, run_id) if target.exists() else path
        df.write.partitionBy(*partition_by).options(**_WRITE_OPTIONS).parquet(
            write_path
        )

        def commit() -> DataFrame:
            if write_path != path:
                target.move_to(self.path(REPLACED, f"{layer}/{name}/{run_id}"))
                Location(self.spark, write_path).move_to(path)
                self.spark.catalog.refreshByPath(path)
            _log.info("Wrote %s", path)
            return self.spark.read.schema(df.schema).parquet(path)

        return commit

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a log table."""
        df.write.mode("append").parquet(self.path(layer, name))

    def append_batch(
        self, df: DataFrame, layer: str, name: str, batch_id: int
    ) -> DataFrame:
        """Append a micro-batch to a table idempotently: a replayed batch replaces its previous attempt."""
        return self.write_table(df, layer, f"{name}/batch_id={batch_id}")

    def read_batches(self, layer: str, name: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from all committed batches of a table."""
        batch_dirs = list_committed_dirs(
            self.spark, self.path(layer, f"{name}/batch_id=*")
        )
        return self.spark.read.schema(schema).parquet(*batch_dirs)

    def next_version(self, layer: str, name: str) -> str:
        """Return the name for a table's next version, which is stored alongside the previous ones."""
        return f"{name}/version-{self._latest_version(layer, name) + 1:06d}"

    def write_version(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write the next version of a table. It becomes visible to readers only once committed."""
        return self.write_table(df, layer, self.next_version(layer, name))

    def read_version(self, layer: str, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read_table(
            layer, f"{name}/version-{self._latest_version(layer, name):06d}"
        )

    def _latest_version(self, layer: str, name: str) -> int:
        version_dirs = list_committed_dirs(
            self.spark, self.path(layer, f"{name}/version-*")
        )
        return max((int(path.rpartition("-")[2]) for path in version_dirs), default=0)

    def current_register(self) -> dict[str, str] | None:
        """Return the latest register log entry, if any: the core ``table`` that reports read and its lineage."""
        entries = self._register_log()
        return (
            json.loads(Location(self.spark, entries[-1]).read_text())
            if entries
            else None
        )

    def publish_register(self, table: str, **lineage: str) -> None:
        """Atomically publish a committed core table as the register that reports read."""
        last_entry_no = max(
            (
                int(path.rpartition("/")[2].removesuffix(".json"))
                for path in self._register_log()
            ),
            default=0,
        )
        entry = Location(self.spark, self.path(INCOMING, uuid.uuid4().hex))
        entry.write_text(json.dumps({"table": table, **lineage}) + "\n")
        entry.move_to(self.path(_REGISTER_LOG, f"{last_entry_no + 1:09d}.json"))

    def _register_log(self) -> list[str]:
        return Location(self.spark, self.path(_REGISTER_LOG, "*.json")).matches()

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's final metrics and write them to ``run_reports/<name>.json``."""
        content = json.dumps(metrics, ensure_ascii=False, default=str)
        _log.info("%s: %s", name, content)
        Location(self.spark, self.path("run_reports", f"{name}.json")).write_text(
            content + "\n"
        )
