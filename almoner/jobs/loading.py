"""Star schema load jobs. Tables are validated before writing, and excluded rows are quarantined with a reason."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.model.spec import Table
from almoner.model.tables import (
    BENEFICIARIES,
    BUDGETS,
    DISTRICTS,
    INSTALLMENTS,
    LOAD_ORDER,
)
from almoner.plans import loading, recovery
from almoner.plans.loading import DROPPED, KEPT, REJECTED
from almoner.plans.star import read_budgets, read_districts
from almoner.session import run_concurrently
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import temporary_checkpoints
from almoner.sources.warehouse import CORE, QUARANTINE, Warehouse

RECOVERY = "recovery"

_PARENT_TABLES = {BENEFICIARIES: DISTRICTS, INSTALLMENTS: BUDGETS}


@dataclass(frozen=True)
class LoadResult:
    """The output DataFrame, row counts and abort status of a table load."""

    frame: DataFrame
    rows_read: int
    rows_dropped: int
    rows_rejected: int
    rows_written: int
    aborted: bool


class Loader:
    """Overwrites core tables with validated, typed rows and quarantines the rest.

    In ``strict`` mode each table load is all-or-nothing: any rejected row aborts it and leaves the existing table
    unchanged. If a parent load aborts, its child table is also left unchanged, since none of its rows can load.
    """

    def __init__(self, warehouse: Warehouse, strict: bool = False):
        self.warehouse = warehouse
        self.strict = strict
        self._aborted: dict[Table, bool] = {}

    def budgets(self, staged_df: DataFrame) -> LoadResult:
        """Load the budget dimension."""
        return self._load(
            BUDGETS, loading.screen_budgets(staged_df), loading.dim_budget
        )

    def districts(self, staged_df: DataFrame) -> LoadResult:
        """Load the district dimension."""
        return self._load(
            DISTRICTS, loading.screen_districts(staged_df), loading.dim_district
        )

    def installments(self, staged_df: DataFrame, budgets_df: DataFrame) -> LoadResult:
        """Load the payment runs whose fiscal year exists in the budget dimension."""
        return self._load(
            INSTALLMENTS,
            loading.screen_installments(staged_df, budgets_df),
            loading.dim_installment,
        )

    @temporary_checkpoints()
    def beneficiaries(
        self, staged_df: DataFrame, districts_df: DataFrame
    ) -> LoadResult:
        """Load the fact table with applicants whose district exists in the district dimension."""
        return self._load(
            BENEFICIARIES,
            loading.screen_beneficiaries(staged_df, districts_df),
            loading.fact_beneficiaries,
        )

    def star_schema(
        self, staged_tables: Mapping[Table, DataFrame]
    ) -> dict[Table, LoadResult]:
        """Load all four tables, validating foreign keys against the parent tables written in this run."""
        spark = self.warehouse.spark
        budgets, districts = run_concurrently(
            spark,
            lambda: self.budgets(staged_tables[BUDGETS]),
            lambda: self.districts(staged_tables[DISTRICTS]),
        )
        installments, beneficiaries = run_concurrently(
            spark,
            lambda: self.installments(staged_tables[INSTALLMENTS], budgets.frame),
            lambda: self.beneficiaries(staged_tables[BENEFICIARIES], districts.frame),
        )
        return {
            BUDGETS: budgets,
            DISTRICTS: districts,
            INSTALLMENTS: installments,
            BENEFICIARIES: beneficiaries,
        }

    @temporary_checkpoints()
    def _load(
        self,
        table: Table,
        screened_df: DataFrame,
        build_table: Callable[[DataFrame], DataFrame],
    ) -> LoadResult:
        warehouse = self.warehouse
        valid_df, invalid_df = screening_result = loading.materialize_screening(
            screened_df
        )
        aborted = (
            self.strict
            and not invalid_df.where(loading.outcome() == REJECTED).isEmpty()
        )
        self._aborted[table] = aborted

        def write_core_table() -> DataFrame:
            typed_df = build_table(valid_df)
            if aborted or self._aborted.get(_PARENT_TABLES.get(table)):
                return warehouse.spark.createDataFrame([], typed_df.schema).limit(0)
            written_df = warehouse.write_table(typed_df, CORE, table.core_name)
            if table is BENEFICIARIES:
                warehouse.publish_register(table.core_name)
            return written_df

        loaded_df, counts, _ = run_concurrently(
            warehouse.spark,
            write_core_table,
            screening_result.counts,
            lambda: warehouse.write_table(
                loading.quarantine(invalid_df), QUARANTINE, table.core_name
            ),
        )
        metrics = {
            "rows_read": sum(counts.values()),
            "rows_dropped": counts[DROPPED],
            "rows_rejected": counts[REJECTED],
            "rows_written": 0 if aborted else counts[KEPT],
            "aborted": aborted,
        }
        abort_details = (
            {"aborted_for": _rejections_by_reason(invalid_df)} if aborted else {}
        )
        warehouse.report(
            f"load_{table.core_name}",
            **metrics,
            rows_quarantined=counts[DROPPED] + counts[REJECTED],
            **abort_details,
        )
        return LoadResult(loaded_df, **metrics)


def _rejections_by_reason(df: DataFrame) -> dict[str, int]:
    # Safe to collect: the table spec defines a small, fixed set of rejection reasons.
    reasons_df = loading.reason_counts(df).where(F.col("outcome") == REJECTED)
    return dict(reasons_df.select("reason", "row_count").collect())


def load_budgets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the budget dimension."""
    return (
        Loader(Warehouse(spark, out_dir))
        .budgets(Inputs(spark, data_dir).loadable(BUDGETS))
        .frame
    )


def load_districts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the district dimension."""
    return (
        Loader(Warehouse(spark, out_dir))
        .districts(Inputs(spark, data_dir).loadable(DISTRICTS))
        .frame
    )


def load_installments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the installment dimension, linking each payment run to a budgeted fiscal year."""
    inputs = Inputs(spark, data_dir)
    return (
        Loader(Warehouse(spark, out_dir))
        .installments(inputs.loadable(INSTALLMENTS), read_budgets(inputs))
        .frame
    )


def load_beneficiaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, cast, validate and assign IDs to the staged applicants, then load and return the fact table."""
    inputs = Inputs(spark, data_dir)
    loader = Loader(Warehouse(spark, out_dir))
    return loader.beneficiaries(
        inputs.loadable(BENEFICIARIES), read_districts(inputs)
    ).frame


@temporary_checkpoints()
def dropped_row_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct misspelled districts in rows dropped by the fact load and write recovered rows to a separate table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    valid_df, invalid_df = screening_result = loading.materialize_screening(
        recovery.rescreen_dropped_rows(
            inputs.loadable(BENEFICIARIES), read_districts(inputs)
        )
    )
    counts, outcomes_df, _, _ = run_concurrently(
        spark,
        screening_result.counts,
        lambda: warehouse.write_table(
            recovery.outcomes(valid_df.unionByName(invalid_df)), RECOVERY, "outcomes"
        ),
        lambda: warehouse.write_table(
            loading.kept_applicants(valid_df), RECOVERY, "recovered_rows"
        ),
        lambda: warehouse.write_table(
            recovery.quarantine(invalid_df), QUARANTINE, "unrecovered_rows"
        ),
    )
    warehouse.report(
        "dropped_row_recovery",
        **{recovery.OUTCOMES[outcome]: count for outcome, count in counts.items()},
    )
    return outcomes_df


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all four tables in strict mode (all-or-nothing per table) and return a summary of each load."""
    staged_tables = {
        table: Inputs(spark, data_dir).loadable(table) for table in LOAD_ORDER
    }
    load_results = Loader(Warehouse(spark, out_dir), strict=True).star_schema(
        staged_tables
    )
    summary_rows = [
        {
            "table_name": F.lit(table.core_name),
            "rows_staged": F.lit(result.rows_read).cast("bigint"),
            "rows_skipped": F.lit(result.rows_dropped).cast("bigint"),
            "rows_violating": F.lit(result.rows_rejected).cast("bigint"),
            "outcome": F.lit("aborted" if result.aborted else "loaded"),
            "rows_loaded": F.lit(result.rows_written).cast("bigint"),
        }
        for table, result in load_results.items()
    ]
    return spark.tvf.inline(
        F.array(*[F.struct(*alias_columns(row)) for row in summary_rows])
    )
