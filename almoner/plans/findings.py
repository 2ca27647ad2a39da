"""Data quality checks across the four staging tables of a delivery."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.dates import fiscal_year
from almoner.model.spec import Table
from almoner.model.tables import BENEFICIARIES, BUDGETS, DISTRICTS, INSTALLMENTS
from almoner.operators.aggregates import group_aggregate
from almoner.operators.frequencies import row_count, ensure_frequency_column
from almoner.operators.joins import union_labelled
from almoner.operators.validation import validate_foreign_key
from almoner.plans import loading

Delivery = Mapping[Table, DataFrame]


def validate_all_tables(
    delivery: Delivery, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Run ``check`` on every table and union the results, with ``table_name`` as the first column."""
    return union_labelled(
        {table.source_name: check(staged, table) for table, staged in delivery.items()},
        "table_name",
    )


def staging_counts(
    delivery: Delivery, get_column_count: Callable[[Table], int]
) -> DataFrame:
    """Compare actual and expected row counts for each staging table. Accepts raw rows or frequency tables."""

    def check_row_count(staged: DataFrame, table: Table) -> DataFrame:
        actual_rows = F.zeroifnull(row_count())
        return group_aggregate(
            ensure_frequency_column(staged),
            [],
            rows_loaded=actual_rows,
            expected_rows=F.lit(table.expected_rows).cast("bigint"),
            column_count=F.lit(get_column_count(table)),
            as_expected=actual_rows == table.expected_rows,
        )

    return validate_all_tables(delivery, check_row_count)


def orphan_rows(delivery: Delivery) -> DataFrame:
    """Find applicants whose district, and payment runs whose fiscal year, is missing from the validated dimension."""
    districts = loading.dim_district(loading.screen_districts(delivery[DISTRICTS]))
    budgets = loading.dim_budget(loading.screen_budgets(delivery[BUDGETS]))
    foreign_keys = {
        BENEFICIARIES: (F.trim("district"), districts.select("district")),
        INSTALLMENTS: (
            fiscal_year(INSTALLMENTS["credit_date"].comparable),
            budgets.select("fiscal_year"),
        ),
    }
    child_tables = {table: delivery[table] for table in foreign_keys}
    return validate_all_tables(
        child_tables,
        lambda staged, table: validate_foreign_key(staged, table, *foreign_keys[table]),
    )
