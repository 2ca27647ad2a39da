"""Spot checks for a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.aggregates import row_counts
from almoner.plans import quality, verification
from almoner.plans.star import Star, read_districts
from almoner.queries.views import v_district_kpis, v_installment_tracker
from almoner.sources.inputs import Inputs
from almoner.sources.warehouse import AUDIT, CORE, RAW, VIEWS, Warehouse


def production_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table."""
    return row_counts(Star.read(Inputs(spark, data_dir)).tables(), "table_name")


def list_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse's tables and materialized views with their columns, plus row counts for the tables."""
    warehouse = Warehouse(spark, data_dir)
    layers = {layer: warehouse.read_layer(layer) for layer in (RAW, CORE, AUDIT, VIEWS)}
    return verification.list_warehouse_objects(spark, layers)


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the register."""
    return verification.first_records(Inputs(spark, data_dir).register())


def top_districts_by_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five districts by total payout."""
    return verification.top_districts_by_payout(v_district_kpis(spark, data_dir))


def top_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fraud cases by amount received."""
    inputs = Inputs(spark, data_dir)
    return verification.top_fraud_cases(inputs.register(), read_districts(inputs))


def installment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment runs in order, with beneficiary counts in lakh and labelled cumulative totals."""
    return verification.installment_timeline(v_installment_tracker(spark, data_dir))


def district_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each district's reported figures against the register."""
    inputs = Inputs(spark, data_dir)
    return verification.district_reconciliation(
        inputs.register(), read_districts(inputs)
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the register's twelve data quality checks with descriptions and expected values, without logging them."""
    return quality.dq_report(Inputs(spark, data_dir).register())


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the register's data quality checks by result: pass, warn or fail."""
    return quality.dq_summary(dq_report(spark, data_dir))
