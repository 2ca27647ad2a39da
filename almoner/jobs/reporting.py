"""Publishing views and storing sets of reports.

Each job ends by reading back what it published and returning row counts and control totals,
with which a recipient can tell that a copy is whole.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.audit import CHECK_RESULT_COLUMNS
from almoner.model.tables import BENEFICIARIES, INSTALLMENTS
from almoner.operators.aggregates import column_totals, control_totals
from almoner.operators.joins import union_labelled
from almoner.plans import analysis, exploration, findings, quality, verification, views
from almoner.plans.conditions import AGE, INCOME, REASON
from almoner.plans.exploration import STATUS
from almoner.plans.star import Star
from almoner.session import map_concurrently, run_concurrently
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import checkpoint, temporary_checkpoints
from almoner.sources.warehouse import AUDIT, CORE, RAW, VIEWS, Warehouse

VIEW_CONTROL_COLUMNS = {
    "v_beneficiary_summary": "is_active",
    "v_district_kpis": "total_disbursed_rs",
    "v_status_breakdown": "beneficiary_count",
    "v_fraud_analysis": "fraudulent_amount_rs",
    "v_installment_tracker": "beneficiaries_paid",
    "v_ekyc_dbt_health": "dbt_failed",
    "v_caste_income_profile": "grievances_filed",
    "v_budget_utilisation": "budget_allocated_cr_rs",
}
REPORT_CONTROL_COLUMNS = {
    "suspension_reasons": "total_rs_already_paid",
    "division_suspension_rank": "total_suspended",
    "lowest_active_districts": "total_applications",
    "division_scorecard": "active_beneficiaries",
    "fraud_loss_breakdown": "total_loss_rs",
    "channel_fraud_risk": "fraud_cases",
    "bank_transfer_performance": "monthly_benefit_at_risk_rs",
    "ekyc_gap_subtotals": "suspended_due_to_ekyc",
    "installment_trend": "beneficiaries_paid",
    "application_cohorts": "total_disbursed_rs",
    "caste_equity": "grievances_filed",
    "underserved_segments": "total_beneficiaries",
}
GRID_CONTROL_COLUMNS = {
    "first_records": "annual_family_income_rs",
    "v_status_breakdown": "beneficiary_count",
    "top_districts_by_payout": "active_beneficiaries",
    "installment_timeline": "beneficiary_change_mom",
    "top_fraud_cases": "total_amount_received_rs",
    "quality_audit": "actual_value",
    "v_budget_utilisation": "budget_change_cr_yoy",
}
# The charts that share a summary of the delivery, under the labels that they need.
CHARTS_BY_DIMENSIONS = {
    (
        STATUS,
        "division",
        "area_type",
        "ekyc_status",
        "dbt_transfer_status",
        "bank_name",
        "aadhaar_bank_linked_npci",
    ): (
        exploration.status_share,
        exploration.division_rates,
        exploration.bank_rates,
        exploration.ekyc_by_area,
    ),
    (
        STATUS,
        "application_mode",
        "fraud_type_detected",
        "caste_category",
        "marital_status",
        "ration_card_type",
    ): (
        exploration.fraud_values,
        exploration.fraud_crosstab,
        exploration.channel_rates,
        exploration.caste_active_rate,
        exploration.marital_by_status,
        exploration.ration_by_status,
    ),
    (STATUS, "application_date", AGE, REASON): (
        exploration.daily_applications,
        exploration.age_histogram,
        exploration.age_box,
        exploration.top_reasons,
    ),
    ("area_type", INCOME): (exploration.income_histogram,),
}
ROW_LEVEL_CHARTS = (exploration.correlations, exploration.headline_kpis)


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the eight reporting views, so that SQL in this session can query them by name."""
    names = views.register_views(Star.read(Inputs(spark, data_dir)))
    return control_totals(
        {name: spark.table(name) for name in names}, VIEW_CONTROL_COLUMNS, "view_name"
    )


@temporary_checkpoints()
def reporting_layer_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the eight views under ``rpt/`` for dashboards and later sessions, and return totals of every column."""
    stored = materialise_views(
        Warehouse(spark, out_dir), Star.read(Inputs(spark, data_dir))
    )
    return union_labelled(
        {name: column_totals(view) for name, view in stored.items()}, "view_name"
    )


def materialise_views(warehouse: Warehouse, star: Star) -> dict[str, DataFrame]:
    """Replace the stored views, all or none, and let SQL in this session read the stored rows by name."""
    builders = {
        name: partial(view.alias, name)
        for name, view in views.build_all_views(star).items()
    }
    stored = warehouse.write_tables(builders, VIEWS)
    for name, view in stored.items():
        view.createOrReplaceTempView(name)
    return stored


def register_stored_views(warehouse: Warehouse) -> list[str]:
    """Let SQL in this session read a warehouse's stored views by name, and return those names."""
    stored = warehouse.read_layer(VIEWS)
    for name, view in stored.items():
        view.createOrReplaceTempView(name)
    return list(stored)


@temporary_checkpoints()
def analysis_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the twelve analytical reports under ``analysis/``."""
    star = Star.read(Inputs(spark, data_dir))
    reports, kpis = run_concurrently(
        spark,
        lambda: analysis.get_report_builders(star.register),
        lambda: checkpoint(views.district_kpis(star.register, star.districts)),
    )
    reports |= {
        "lowest_active_districts": lambda: analysis.lowest_active_districts(kpis),
        "division_scorecard": lambda: analysis.division_scorecard(kpis),
        "installment_trend": lambda: analysis.installment_trend(
            views.installment_tracker(star.installments, star.budgets)
        ),
    }
    return control_totals(
        Warehouse(spark, out_dir).write_tables(reports, "analysis"),
        REPORT_CONTROL_COLUMNS,
        "report_name",
    )


def verification_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the inventory of a loaded warehouse and its seven spot checks under ``verification/``."""
    star = Star.read(Inputs(spark, data_dir))
    view_names = views.register_views(star)
    stored = {
        layer: Warehouse(spark, data_dir).read_layer(layer)
        for layer in (RAW, CORE, AUDIT)
    }
    layers = {
        layer: tables
        for layer, tables in (stored | {CORE: star.tables() | stored[CORE]}).items()
        if tables
    }
    grids = {
        "object_inventory": lambda: verification.object_inventory(layers, view_names),
        "first_records": lambda: verification.first_records(star.register),
        "v_status_breakdown": lambda: spark.table("v_status_breakdown"),
        "top_districts_by_payout": lambda: verification.top_districts_by_payout(
            spark.table("v_district_kpis")
        ),
        "installment_timeline": lambda: verification.installment_timeline(
            spark.table("v_installment_tracker")
        ),
        "top_fraud_cases": lambda: verification.top_fraud_cases(
            star.register, star.districts
        ),
        "quality_audit": lambda: quality.dq_report(star.register).select(
            *CHECK_RESULT_COLUMNS
        ),
        "v_budget_utilisation": lambda: spark.table("v_budget_utilisation"),
    }
    return control_totals(
        Warehouse(spark, out_dir).write_tables(grids, "verification"),
        GRID_CONTROL_COLUMNS,
        "grid_name",
    )


@temporary_checkpoints()
def exploration_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the data of every exploratory chart under ``exploration/`` and return the headline figures."""
    inputs = Inputs(spark, data_dir)
    applicants = inputs.staged(BENEFICIARIES)
    runs = inputs.staged(INSTALLMENTS)

    def summarised(labels: tuple[str, ...]) -> DataFrame:
        return checkpoint(exploration.summarise(applicants, *labels))

    summaries = map_concurrently(spark, summarised, CHARTS_BY_DIMENSIONS)
    sources = zip(
        [*CHARTS_BY_DIMENSIONS.values(), ROW_LEVEL_CHARTS],
        [*summaries, applicants],
        strict=True,
    )
    results = {
        f"eda_{chart.__name__}": partial(chart, source)
        for charts, source in sources
        for chart in charts
    } | {
        "eda_payment_runs": lambda: exploration.payment_runs(runs),
        "eda_table_shapes": lambda: findings.staging_counts(
            {BENEFICIARIES: summaries[0], INSTALLMENTS: runs}, inputs.column_count
        ),
    }
    return Warehouse(spark, out_dir).write_tables(results, "exploration")[
        "eda_headline_kpis"
    ]
