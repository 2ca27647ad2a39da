"""Post-load spot checks and reconciliation reports for manual review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import scale_units
from almoner.functions.text import lowercase_columns, format_amount
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate, row_counts
from almoner.operators.joins import join_dimension, union_labelled
from almoner.operators.ordering import sort_summary
from almoner.plans import conditions as rows
from almoner.plans.conditions import AMOUNT, INCOME, INSTALLMENTS_RECEIVED
from almoner.plans.views import DISTRICT_ATTRIBUTES
from almoner.sources.warehouse import VIEWS

# Installments that get a cumulative total label on the timeline.
LABELLED_INSTALLMENTS = (1, 4, 7, 11, 17)


def object_inventory(
    layers: Mapping[str, Mapping[str, DataFrame]], view_names: Sequence[str]
) -> DataFrame:
    """List each layer's tables with their row counts, plus the views with a null row count."""
    table_counts = union_labelled(
        {layer: row_counts(tables, "object_name") for layer, tables in layers.items()},
        "layer",
    )
    tables = table_counts.select(
        "layer", "object_name", F.lit("table").alias("object_type"), "row_count"
    )
    names = table_counts.sparkSession.tvf.explode(F.lit(list(view_names))).toDF(
        "object_name"
    )
    views = names.withColumns({"layer": F.lit(VIEWS), "object_type": F.lit("view")})
    return sort_summary(
        tables.unionByName(views, allowMissingColumns=True), "layer", "object_name"
    )


def list_warehouse_objects(
    spark: SparkSession, layers: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """List all objects with row and column counts, sorted by layer and name. Reporting views have a null row count."""
    schema = "layer string, object_name string, object_type string, row_count bigint, column_count int"
    inventory = spark.createDataFrame([], schema).limit(0)
    for layer, objects in layers.items():
        for name, df in objects.items():
            object_type, count = (
                ("view", F.lit(None)) if layer == VIEWS else ("table", F.count("*"))
            )
            source = spark.range(1) if layer == VIEWS else df
            inventory = inventory.union(
                source.select(
                    *map(F.lit, (layer, name, object_type)),
                    count,
                    F.lit(len(df.columns)),
                )
            )
    return sort_summary(inventory, "layer", "object_name")


def first_records(register: DataFrame, k: int = 5) -> DataFrame:
    """Return the main columns of the first ``k`` records by ``record_id``."""
    main_columns = register.select(
        "record_id",
        "beneficiary_id",
        "application_date",
        "district",
        "caste_category",
        INCOME,
        "application_status",
        "monthly_benefit_rs",
        INSTALLMENTS_RECEIVED,
        AMOUNT,
        "ekyc_status",
    )
    return main_columns.orderBy("record_id").limit(k)


def top_districts_by_payout(kpis: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` district KPI rows by total disbursement, with the amount in crore."""
    top_districts = kpis.orderBy(
        F.desc("total_disbursed_rs"), "district", "division"
    ).limit(k)
    return top_districts.select(
        "district",
        "division",
        "active_beneficiaries",
        "active_rate_pct",
        scale_units("total_disbursed_rs", scheme.CRORE, places=2, digits=14).alias(
            "disbursed_cr_rs"
        ),
        "suspension_rate_pct",
        "total_fraud_cases",
    )


def top_fraud_cases(
    register: DataFrame, districts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` fraud cases by amount received. Division comes from the dimension, not the application."""
    district_columns = ("district", "division", *DISTRICT_ATTRIBUTES)
    cases = join_dimension(
        register.where(rows.is_fraud()).drop("division"),
        districts.select(*district_columns),
        "district",
    )
    report = cases.select(
        "record_id", "beneficiary_id", *district_columns, "application_status", AMOUNT
    )
    return report.orderBy(F.desc(AMOUNT), "beneficiary_id", "record_id").limit(k)


def with_chart_annotations(installments: DataFrame) -> DataFrame:
    """Add chart columns: beneficiaries paid in lakh, a double payment flag and cumulative total labels."""
    is_labelled = F.col("installment_no").isin(*LABELLED_INSTALLMENTS)
    return installments.withColumns(
        {
            "beneficiaries_paid_lakh": scale_units(
                "beneficiaries_paid", scheme.LAKH, places=5, digits=10
            ),
            "is_double_payment": F.col("amount_per_beneficiary_rs")
            == scheme.DOUBLE_PAYMENT_RS,
            "cumulative_label": F.when(
                is_labelled, format_amount("cumulative_disbursed_cr_rs", suffix=" Cr")
            ),
        }
    )


def installment_timeline(tracker: DataFrame) -> DataFrame:
    """Format the installment tracker as a timeline for charts."""
    timeline = with_chart_annotations(tracker).select(
        "installment_no",
        "month_label",
        "fiscal_year",
        "amount_per_beneficiary_rs",
        "beneficiaries_paid_lakh",
        "total_disbursed_cr_rs",
        "cumulative_disbursed_cr_rs",
        "beneficiary_change_mom",
        "is_double_payment",
        "cumulative_label",
    )
    return timeline.orderBy("installment_no")


def district_reconciliation(register: DataFrame, districts: DataFrame) -> DataFrame:
    """Reconcile reported district totals against the register, with one row per district and metric."""
    metrics = {
        "total_applications": F.count("*"),
        "active": F.count_if(rows.is_active()),
        "male_fraud_cases": F.count_if(rows.has_fraud_type(scheme.MALE_REGISTRANT)),
        "govt_emp_cases": F.count_if(rows.has_fraud_type(scheme.GOVT_EMPLOYEE)),
        "dual_scheme": F.count_if(rows.on_second_scheme()),
        "total_disbursed_rs": F.sum(AMOUNT),
    }
    joined = join_dimension(
        districts,
        group_aggregate(register, lowercase_columns("district"), **metrics),
        "district",
        "left",
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"synthetic_{name}").cast("bigint").alias("claimed"),
            F.zeroifnull(name).alias("counted"),
        )
        for name in metrics
    ]
    unpivoted = joined.select("district", F.inline(F.array(*comparisons)))
    return unpivoted.withColumn("difference", F.col("counted") - F.col("claimed"))


def status_district_totals(register: DataFrame) -> DataFrame:
    """Compute control totals by status and district for reconciling a copy of the register with its source."""
    return group_aggregate(
        register,
        lowercase_columns("application_status", "district"),
        row_count=F.count("*"),
        first_date=F.min("application_date"),
        last_date=F.max("application_date"),
        fraud_cases=F.count_if(rows.is_fraud()),
        ekyc_completed=F.count_if(rows.ekyc_completed()),
        total_disbursed_rs=F.sum(AMOUNT),
    )
