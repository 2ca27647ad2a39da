"""Derive the payment ledger from the register and reconcile it."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans import payments
from almoner.plans.star import read_schedule
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import checkpoint
from almoner.sources.warehouse import Warehouse

PAYMENTS = "payments"


def payment_run_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate each record's installments to payment runs and reconcile the ledger against reported run totals."""
    inputs = Inputs(spark, data_dir)
    installments_df = checkpoint(read_schedule(inputs)[0])
    payments_df = payments.with_payments(inputs.register(), installments_df)
    table_builders = {
        "ledger": lambda: payments.ledger(payments_df),
        "unbalanced_records": lambda: payments.unbalanced_records(payments_df),
    }
    written_tables = Warehouse(spark, out_dir).write_tables(table_builders, PAYMENTS)
    return payments.run_reconciliation(written_tables["ledger"], installments_df)
