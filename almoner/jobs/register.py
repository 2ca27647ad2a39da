"""Jobs that maintain the register without a full reload. Inputs are never modified.

Merges and updates build on the warehouse's current register to avoid losing earlier changes, and fall back to the
one in ``data_dir`` only if the warehouse has none. Each result is written as a new version, so readers still see
the last complete version if a job fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.jobs.audit import audit_register
from almoner.jobs.reporting import materialise_views
from almoner.model.spec import Table
from almoner.model.tables import BENEFICIARIES, DISTRICTS, INSTALLMENTS
from almoner.operators.ordering import number_file_rows
from almoner.operators.partitioning import repartition_by_counted_ranges
from almoner.plans import changes, loading, verification
from almoner.plans.conditions import REASON
from almoner.plans.star import Star, read_districts, read_schedule
from almoner.session import map_concurrently, run_concurrently
from almoner.sources.clustered import CLUSTERED, with_clustering_keys
from almoner.sources.inputs import REGISTER, Inputs, read_register
from almoner.sources.scratch import (
    checkpoint,
    materialize_as_parquet,
    temporary_checkpoints,
)
from almoner.sources.storage import Location
from almoner.sources.warehouse import CORE, QUARANTINE, Warehouse

UNMERGED_ROWS = "unmerged_rows"
UNMATCHED_UPDATES = "unmatched_updates"


class RegisterRevision:
    """Resolves the register version a job starts from, ``base``, and publishes the next version.

    Reruns are idempotent: a job rerun on unchanged input files reuses its previous base version.
    """

    def __init__(self, job_name: str, inputs: Inputs, warehouse: Warehouse):
        self._warehouse = warehouse
        run_id = f"{job_name}:{_files_digest(inputs)}"
        current = warehouse.current_register()
        if current is None:
            base_path = (
                inputs.register_path()
                or Inputs(warehouse.spark, warehouse.root).register_path()
            )
        else:
            base_path = (
                current["base"]
                if current.get("run") == run_id
                else warehouse.path(CORE, current["table"])
            )
        if base_path is None:
            raise FileNotFoundError(
                f"Neither {inputs.folder} nor {warehouse.root} holds a {REGISTER}."
            )
        self.base = read_register(inputs.spark, base_path)
        self._origin = {"run": run_id, "base": base_path}

    def publish(self, register_df: DataFrame) -> DataFrame:
        """Write the next register version, mark it as current and return it."""
        version = self._warehouse.next_version(CORE, REGISTER)
        written_df = self._warehouse.write_table(register_df, CORE, version)
        self._warehouse.publish_register(version, **self._origin)
        return written_df


@temporary_checkpoints()
def clustered_register_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the register clustered by common filter columns and return its control totals.

    The copy is partitioned by status and sorted by district, date, fraud type and eKYC status, so Parquet statistics
    enable data skipping. It is published as the current register for reporting, unless the warehouse already has
    a register other than the source of this copy.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    clustering_keys = ["status_key", "district_key", "application_date"]
    partitioned_df = repartition_by_counted_ranges(
        with_clustering_keys(inputs.register()), clustering_keys, "record_id"
    )
    clustered_df = partitioned_df.sortWithinPartitions(
        *clustering_keys, "fraud_type_detected", "ekyc_status"
    )
    written_df = warehouse.write_table(
        clustered_df, CORE, CLUSTERED, partition_by=["status_key"]
    )
    current_path = Inputs(spark, warehouse.root).register_path()
    if current_path is None or Location(spark, current_path).is_same_as(
        inputs.register_path()
    ):
        warehouse.publish_register(CLUSTERED)
    warehouse.report("clustered_register_write", rows_written=written_df.count())
    return verification.status_district_totals(written_df)


@temporary_checkpoints()
def register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid incoming rows into the register and return the merged table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    revision = RegisterRevision("register_upsert", inputs, warehouse)
    merged_df, quarantine_df, metrics = _merge(
        revision.base,
        inputs,
        read_districts(_resolve_dimension_source(DISTRICTS, inputs, warehouse)),
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: revision.publish(merged_df),
        lambda: warehouse.write_table(quarantine_df, QUARANTINE, UNMERGED_ROWS),
    )
    warehouse.report("register_upsert", **metrics, rows_written=written_df.count())
    return written_df


@temporary_checkpoints()
def warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rows, apply status updates, audit the result, materialize views and return control totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    revision = RegisterRevision("warehouse_refresh", inputs, warehouse)
    updates_df = inputs.updates()
    districts_df = read_districts(
        _resolve_dimension_source(DISTRICTS, inputs, warehouse)
    )
    schedule_dfs = read_schedule(
        _resolve_dimension_source(INSTALLMENTS, inputs, warehouse)
    )
    dimension_dfs = map_concurrently(spark, checkpoint, [districts_df, *schedule_dfs])

    merged_df, quarantine_df, metrics = _merge(revision.base, inputs, dimension_dfs[0])
    merged_df = materialize_as_parquet(merged_df)
    quarantine_builders = {
        UNMERGED_ROWS: lambda: quarantine_df,
        UNMATCHED_UPDATES: lambda: changes.unmatched_updates(merged_df, updates_df),
    }
    unmatched_df = warehouse.write_tables(quarantine_builders, QUARANTINE)[
        UNMATCHED_UPDATES
    ]
    refreshed_df = revision.publish(changes.apply_status_updates(merged_df, updates_df))

    star = Star(refreshed_df.select(revision.base.columns), *dimension_dfs)
    run_concurrently(
        spark,
        lambda: audit_register(warehouse, star.register),
        lambda: materialise_views(warehouse, star),
    )
    warehouse.report(
        "warehouse_refresh", **metrics, unmatched_updates=unmatched_df.count()
    )
    return changes.refresh_control_totals(refreshed_df)


@temporary_checkpoints()
def apply_status_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the update feed to the register and return each record's current statuses."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    revision = RegisterRevision("apply_status_updates", inputs, warehouse)
    register_df = revision.base
    updates_df = inputs.updates()
    updated_df, unmatched_df = run_concurrently(
        spark,
        lambda: revision.publish(changes.apply_status_updates(register_df, updates_df)),
        lambda: warehouse.write_table(
            changes.unmatched_updates(register_df, updates_df),
            QUARANTINE,
            UNMATCHED_UPDATES,
        ),
    )
    warehouse.report(
        "apply_status_updates",
        rows_written=updated_df.count(),
        unmatched_updates=unmatched_df.count(),
    )
    return updated_df.select(
        "record_id",
        "beneficiary_id",
        "application_status",
        REASON,
        "ekyc_status",
        "dbt_transfer_status",
        "updates",
        "last_changed_at",
    )


def _merge(
    register_df: DataFrame, inputs: Inputs, districts_df: DataFrame
) -> tuple[DataFrame, DataFrame, dict]:
    """Upsert incoming rows and return the merged register, the rows to quarantine and the run metrics."""
    valid_df, invalid_df = screening_result = loading.materialize_screening(
        loading.screen_beneficiaries(inputs.loadable(BENEFICIARIES), districts_df)
    )
    id_conflicts = changes.find_application_id_conflicts(
        register_df, loading.kept_applicants(valid_df)
    )
    numbered_df = number_file_rows(valid_df, "delivery_no")
    if not id_conflicts.is_empty:
        invalid_df = invalid_df.unionByName(
            changes.reject_id_conflicts(valid_df, id_conflicts)
        )
        numbered_df = changes.reject_id_conflicts(numbered_df, id_conflicts)
    merged_df = changes.upsert_delivery(
        register_df, loading.kept_applicants(numbered_df, "delivery_no")
    )
    metrics = {
        "delivery": screening_result.counts(),
        "rows_set_aside": id_conflicts.stored.count(),
    }
    return merged_df, loading.quarantine(invalid_df), metrics


def _resolve_dimension_source(
    dimension: Table, inputs: Inputs, warehouse: Warehouse
) -> Inputs:
    """Return ``inputs`` if it contains the dimension, otherwise fall back to the warehouse."""
    has_dimension = inputs.staged_path(dimension) or inputs.has_files(dimension)
    return inputs if has_dimension else Inputs(warehouse.spark, warehouse.root)


def _files_digest(inputs: Inputs) -> int | None:
    """Hash input file metadata to detect added, removed or modified files without reading their contents."""
    files_df = inputs.spark.read.format("binaryFile").load(
        inputs.folder, recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
