"""Full warehouse rebuild from source data."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.audit import RESULTS_TABLE, audit_register
from almoner.jobs.loading import Loader
from almoner.jobs.staging import stage_table
from almoner.model.tables import (
    BENEFICIARIES,
    BUDGETS,
    DISTRICTS,
    INSTALLMENTS,
    LOAD_ORDER,
)
from almoner.plans.star import Star
from almoner.plans.verification import object_inventory
from almoner.plans.views import register_views
from almoner.session import map_concurrently, run_concurrently
from almoner.sources.inputs import Inputs
from almoner.sources.warehouse import AUDIT, CORE, RAW, Warehouse


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage, load, publish and audit the source data, and return an inventory of tables and views.

    Each step overwrites its own output, so the job can be rerun to recover from a failure at any point.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    staged_dfs = map_concurrently(
        spark, lambda table: stage_table(warehouse, inputs, table), LOAD_ORDER
    )
    staged_tables = dict(zip(LOAD_ORDER, staged_dfs, strict=True))

    load_results = Loader(warehouse).star_schema(staged_tables)
    star = Star(
        *[
            load_results[table].frame
            for table in (BENEFICIARIES, DISTRICTS, INSTALLMENTS, BUDGETS)
        ]
    )
    views, audit_df = run_concurrently(
        spark,
        lambda: register_views(star),
        lambda: audit_register(warehouse, star.register),
    )

    layers = {
        RAW: {table.raw_name: staged_df for table, staged_df in staged_tables.items()},
        CORE: star.tables(),
        AUDIT: {RESULTS_TABLE: audit_df},
    }
    return object_inventory(layers, views)
