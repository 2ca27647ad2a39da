"""Applicant-level extracts for officers and auditors to follow up."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.numbers import scale_units
from almoner.functions.predicates import classify, is_label, mentions
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.components import link_records
from almoner.operators.distributions import exact_quantiles, outlier_bounds
from almoner.operators.frequencies import build_frequency_table
from almoner.operators.joins import join_left
from almoner.operators.lookups import materialize_lookup, join_lookup
from almoner.operators.ordering import page, running_totals, add_surrogate_key
from almoner.plans import conditions as rows
from almoner.plans.conditions import AMOUNT, INCOME, INSTALLMENTS_RECEIVED, REASON
from almoner.session import run_concurrently

BANK_ACCOUNT_COLUMNS = ("ifsc_code", "bank_account_masked")
IDENTITY_COLUMNS = (
    "aadhaar_number_masked",
    "birth_year_approx",
    "district",
    "taluka_ward_anganwadi",
)


def case_search(
    register: DataFrame, date_range: tuple[date, date], reason_keyword: str
) -> DataFrame:
    """Find paid, suspended applicants who applied in the date range and whose reason has the keyword or is null."""
    predicate = (
        rows.is_suspended()
        & F.col("application_date").between(*date_range)
        & (mentions(REASON, reason_keyword) | F.isnull(REASON))
        & (F.col(AMOUNT) > 0)
    )
    return register.where(predicate).select(
        "record_id",
        "beneficiary_id",
        "district",
        "application_date",
        "application_status",
        REASON,
        "ekyc_status",
        scale_units(AMOUNT, scheme.LAKH, places=5, digits=10).alias("amount_lakh"),
    )


def payout_ranked_extract(register: DataFrame) -> DataFrame:
    """Compute each applicant's row number, rank and running total by descending amount received.

    Only the row number (``place``) needs a full sort. The running total grows linearly across rows with the same
    amount, so it and the rank are derived from the row number and a lookup with one row per distinct amount.
    """
    amount = F.col(AMOUNT)
    applicants = register.select(
        "record_id", "beneficiary_id", AMOUNT, "first_payment_date"
    )
    totals_by_amount = group_aggregate(
        register, [AMOUNT], people=F.count("*"), paid=F.sum(amount)
    )
    # Bitwise NOT reverses the sort order of integers, and unlike negation it cannot overflow.
    cumulative_totals = running_totals(
        totals_by_amount, [], F.bitwise_not(amount), ["people", "paid"]
    )
    numbered_df, totals_lookup = run_concurrently(
        register.sparkSession,
        lambda: add_surrogate_key(
            applicants, [amount.desc(), "first_payment_date", "record_id"], "place"
        ),
        lambda: materialize_lookup(
            cumulative_totals.select(AMOUNT, "people_before", "paid_before")
        ),
    )
    return totals_lookup.join_to(numbered_df, [AMOUNT]).select(
        *applicants.columns,
        "place",
        (F.col("people_before") + 1).alias("payout_rank"),
        (
            F.col("paid_before") + (F.col("place") - F.col("people_before")) * amount
        ).alias("running_total_rs"),
    )


def register_page(register: DataFrame, offset: int, page_size: int) -> DataFrame:
    """Return one page of the register, sorted by district and then by descending application date."""
    columns = (
        "beneficiary_id",
        "district",
        "application_date",
        "first_payment_date",
        "application_status",
    )
    sort_keys = [
        F.lower("district"),
        F.desc("application_date"),
        "first_payment_date",
        "record_id",
    ]
    return page(
        register.select("record_id", *columns), sort_keys, offset, page_size
    ).select("record_id", "place", *columns)


def district_costly_fraud(register: DataFrame, districts: DataFrame) -> DataFrame:
    """Return fraud cases paid above their district's reported average. Districts with none get one null-padded row."""
    case_columns = ("record_id", "beneficiary_id", AMOUNT)
    totals = districts.select(
        "district",
        "division",
        "synthetic_total_applications",
        "synthetic_total_disbursed_rs",
    )
    fraud_cases = register.where(rows.is_fraud()).select("district", *case_columns)
    extrapolated_total = F.col(AMOUNT).cast("bigint") * F.col(
        "synthetic_total_applications"
    )
    joined_df = join_left(
        totals,
        fraud_cases,
        "district",
        extrapolated_total > F.col("synthetic_total_disbursed_rs"),
    )
    return joined_df.select("district", "division", *case_columns)


def income_outliers(register: DataFrame) -> DataFrame:
    """Return applicants whose family income is an IQR outlier within their district and area type."""
    keys = ["district", "area_type"]
    incomes = register.select("record_id", *lowercase_columns(*keys), INCOME)
    quartiles = exact_quantiles(
        build_frequency_table(incomes, *keys, INCOME),
        INCOME,
        keys,
        {"q1": 0.25, "q3": 0.75},
    )
    lower_bound, upper_bound = outlier_bounds()
    outlier_side = classify(
        [(F.col(INCOME) < lower_bound, "low"), (F.col(INCOME) > upper_bound, "high")]
    )
    return (
        join_lookup(incomes, quartiles, keys)
        .withColumn("side", outlier_side)
        .dropna(subset="side")
    )


def missed_installments(register: DataFrame, installments: DataFrame) -> DataFrame:
    """Return active beneficiaries with fewer installments received than payment runs since their start date."""
    # Run numbers are unique and at most 255, so the dates of all runs fit in one small array.
    run_dates = installments.agg(F.collect_list("credit_date")).scalar()
    active_df = register.where(rows.is_active()).withColumn("run_dates", run_dates)
    start_date = F.coalesce("first_payment_date", "application_date")
    runs_due = F.size(
        F.filter("run_dates", lambda credit_date: credit_date >= start_date)
    )
    runs_missed = runs_due - F.col(INSTALLMENTS_RECEIVED)
    return active_df.where(runs_missed > 0).select(
        "record_id",
        "beneficiary_id",
        "district",
        INSTALLMENTS_RECEIVED,
        runs_due.alias("runs_due"),
        runs_missed.alias("runs_missed"),
        (runs_missed.cast("bigint") * F.col("monthly_benefit_rs")).alias(
            "minimum_arrears_rs"
        ),
    )


def eligibility_breaches(register: DataFrame) -> DataFrame:
    """Return one row per active beneficiary and violated eligibility rule (``ground``), with the amounts at risk."""
    gets_full_benefit = F.col("monthly_benefit_rs") > scheme.SECOND_SCHEME_BENEFIT_RS
    rules = {
        "income_over_cap": F.col(INCOME) >= scheme.INCOME_CAP_RS,
        "applied_outside_window": ~F.col("application_date").between(
            *scheme.APPLICATION_WINDOW
        ),
        "declared_male": is_label("declared_gender", scheme.MALE),
        "govt_employee_in_family": is_label("family_member_govt_employee", scheme.YES),
        "tax_payer_in_family": is_label("income_tax_payer_in_family", scheme.YES),
        "flagged_for_fraud": rows.is_fraud(),
        "full_benefit_on_second_scheme": rows.on_second_scheme() & gets_full_benefit,
    }
    violation = F.explode(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    ).alias("ground")
    exploded_df = register.where(rows.is_active()).select(
        "record_id",
        "beneficiary_id",
        "district",
        violation,
        "monthly_benefit_rs",
        AMOUNT,
    )
    return exploded_df.dropna(subset="ground")


def audit_sample(register: DataFrame, rows_per_stratum: int, seed: str) -> DataFrame:
    """Draw a deterministic sample stratified by district and status, using the SHA-256 of ``<seed>:<id>``.

    Spark applies the per-stratum limit in each input partition, so a large stratum is never shuffled in full.
    """
    stratum_keys = ["district", "application_status"]
    applicants = register.select(
        "record_id", *lowercase_columns("beneficiary_id", *stratum_keys)
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "beneficiary_id"), 256)
    window = Window.partitionBy(*stratum_keys).orderBy(sample_hash, "record_id")
    numbered_df = applicants.withColumn("draw_no", F.row_number().over(window))
    stratum_sizes = group_aggregate(applicants, stratum_keys, stratum_rows=F.count("*"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    sample_df = numbered_df.where(F.col("draw_no") <= rows_per_stratum).join(
        stratum_sizes, stratum_keys
    )
    return sample_df.select(
        *numbered_df.columns, "stratum_rows", weight.alias("sample_weight")
    )


def duplicate_registration_clusters(register: DataFrame) -> DataFrame:
    """Cluster records linked by a shared bank account or identity fields, and add each cluster's size and payout."""
    records = register.select(
        "record_id",
        AMOUNT,
        *lowercase_columns(*BANK_ACCOUNT_COLUMNS, *IDENTITY_COLUMNS),
    )
    members = link_records(
        records, "record_id", [BANK_ACCOUNT_COLUMNS, IDENTITY_COLUMNS], carry=[AMOUNT]
    )
    measures = {
        "cluster_id": F.min("record_id"),
        "cluster_size": F.count("*"),
        "cluster_paid_rs": F.sum(AMOUNT),
    }
    clusters = group_aggregate(members, ["component"], **measures)
    return join_lookup(members, clusters, ["component"]).select("record_id", *measures)
