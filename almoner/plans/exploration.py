"""Chart datasets for exploratory analysis of a delivery.

Applicant data is read as staged, including duplicate and invalid rows.
Rates are unrounded percentages, and text is trimmed and lowercased. Raw text has unbounded cardinality,
so labels are never ranked or totalled in a single task. Functions that only count labels also accept
the output of ``summarise``, grouped by any superset of those label columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.numbers import unrounded_percent
from almoner.functions.predicates import bucketize, is_label
from almoner.functions.text import short_label
from almoner.model import scheme
from almoner.model.tables import INSTALLMENTS
from almoner.operators.aggregates import group_aggregate
from almoner.operators.distributions import QUARTILES, box_stats, histogram
from almoner.operators.frequencies import (
    filter_counts,
    crosstab,
    crosstab_cells,
    build_frequency_table,
    row_count,
    drop_null_entries,
)
from almoner.operators.joins import with_group_aggregates
from almoner.operators.moments import correlation_matrix
from almoner.operators.ordering import reindex, add_surrogate_key, top_k
from almoner.operators.windows import centred_mean, exclusive_running_total
from almoner.plans import conditions as rows
from almoner.plans.conditions import AGE, AMOUNT, INCOME, INSTALLMENTS_RECEIVED, REASON
from almoner.plans.profiling import read_leniently, value_frequencies
from almoner.plans.verification import with_chart_annotations
from almoner.sources.scratch import checkpoint

STATUS = "application_status"

_STATUS_COLUMNS = {
    "active": scheme.ACTIVE.lower(),
    "suspended_ineligible": scheme.SUSPENDED_INELIGIBLE.lower(),
    "suspended_pending": scheme.SUSPENDED_PENDING.lower(),
    "pending_approval": scheme.PENDING_APPROVAL.lower(),
}
_EKYC_COLUMNS = {
    "completed": scheme.EKYC_COMPLETED.lower(),
    "pending": scheme.EKYC_PENDING.lower(),
    "failed_expired": scheme.EKYC_FAILED.lower(),
    "not_started": scheme.EKYC_NOT_STARTED.lower(),
}


def summarise(staged: DataFrame, *label_columns: str) -> DataFrame:
    """Build a frequency table of raw labels. When grouping by caste, also sum and count the parseable incomes."""
    if "caste_category" not in label_columns:
        return build_frequency_table(staged, *label_columns)
    incomes = read_leniently(staged, INCOME, carry=label_columns)
    return build_frequency_table(
        incomes, *label_columns, income_sum=F.sum(INCOME), incomes=F.count(INCOME)
    )


def _count_normalised_values(staged: DataFrame, *columns: str) -> DataFrame:
    """Build a frequency table, aggregating first so that each distinct raw entry is normalised only once."""
    return read_leniently(
        build_frequency_table(staged, *columns), *columns, carry=["frequency"]
    )


def _rate(condition: Column) -> Column:
    return unrounded_percent(row_count(condition), row_count())


def headline_kpis(staged: DataFrame) -> DataFrame:
    """Return one row with the record count, key rates, total disbursed, and min/max date, age and income."""
    rate_conditions = {
        "active_rate": rows.is_active(),
        "suspension_rate": rows.is_suspended(),
        "ekyc_rate": rows.ekyc_completed(),
        "dbt_rate": rows.transfer_credited(),
    }
    condition_columns = (
        STATUS,
        "ekyc_status",
        "dbt_transfer_status",
        "grievance_filed",
    )
    range_columns = {"date": "application_date", "age": AGE, "income": INCOME}
    range_aggs = {"min": F.min, "max": F.max}
    return group_aggregate(
        read_leniently(staged, *condition_columns, AMOUNT, *range_columns.values()),
        [],
        records=F.count("*"),
        **{
            name: unrounded_percent(F.count_if(condition), F.count("*"))
            for name, condition in rate_conditions.items()
        },
        grievances_filed=F.count_if(rows.filed_grievance()),
        total_disbursed_cr=F.sum(AMOUNT) / scheme.CRORE,
        **{
            f"{prefix}_{name}": agg(column)
            for name, column in range_columns.items()
            for prefix, agg in range_aggs.items()
        },
    )


def status_share(staged: DataFrame) -> DataFrame:
    """Return the count and percentage of applicants per status, including null, in descending order of count."""
    status_counts = group_aggregate(
        _count_normalised_values(staged, STATUS), [STATUS], applicants=row_count()
    )
    with_total = with_group_aggregates(
        checkpoint(status_counts), [], delivered=F.sum("applicants")
    )
    share = unrounded_percent("applicants", "delivered").alias("share_pct")
    return with_total.select(STATUS, "applicants", share).orderBy(
        F.desc("applicants"), STATUS
    )


def fraud_values(staged: DataFrame) -> DataFrame:
    """Return the frequency of each fraud type. Blanks are counted separately from the string "none"."""
    frequencies = value_frequencies(staged, ("fraud_type_detected",))
    return frequencies.drop("column_name").withColumnRenamed(
        "label", "fraud_type_detected"
    )


def age_histogram(staged: DataFrame, bins: int = 22) -> DataFrame:
    """Compute an equal-width histogram of age, along with the mean age."""
    binned = histogram(_count_normalised_values(staged, AGE), AGE, bins).drop(
        "group_size"
    )
    return binned.withColumnsRenamed(
        {"frequency": "applicants", "group_mean": "mean_age"}
    )


def age_box(staged: DataFrame) -> DataFrame:
    """Compute box plot statistics of age for each of the four statuses, including those with no applicants."""
    stats = box_stats(
        _count_normalised_values(staged, STATUS, AGE), AGE, [STATUS], few_values=True
    )
    reindexed = reindex(stats, STATUS, list(_STATUS_COLUMNS.values())).fillna(
        0, ["group_size", "outliers"]
    )
    age_count = F.col("group_size").alias("ages")
    return reindexed.select(
        STATUS, age_count, *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def income_histogram(staged: DataFrame, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms of rural and urban family income, each binned over its own range."""
    incomes = filter_counts(
        _count_normalised_values(staged, "area_type", INCOME),
        is_label("area_type", scheme.RURAL, scheme.URBAN),
    )
    binned = histogram(incomes, INCOME, bins, ["area_type"]).drop("group_mean")
    return binned.withColumnRenamed("frequency", "applicants")


def ration_by_status(staged: DataFrame) -> DataFrame:
    """Return stacked bar data for the four statuses by the three ration card types. Absent types get null values."""
    card_column = "ration_card_type"
    counts = crosstab(
        _count_normalised_values(staged, card_column, STATUS),
        card_column,
        STATUS,
        _STATUS_COLUMNS,
    )
    segments = [
        F.struct(
            F.lit(status_no).alias("status_no"),
            F.lit(status).alias(STATUS),
            F.col(name).alias("applicants"),
        )
        for status_no, (name, status) in enumerate(_STATUS_COLUMNS.items(), 1)
    ]
    card_counts = reindex(
        counts,
        card_column,
        [label.lower() for label in scheme.RATION_CARDS],
        position="card_no",
    )
    bars = card_counts.select("card_no", card_column, F.inline(F.array(*segments)))
    offset = exclusive_running_total(
        "applicants", Window.partitionBy("card_no").orderBy("status_no")
    )
    return bars.withColumn("stack_offset", F.when(F.isnotnull("applicants"), offset))


def top_reasons(staged: DataFrame, k: int = 8, label_length: int = 40) -> DataFrame:
    """Return the ``k`` most frequent suspension reasons, with labels truncated to fit a chart."""
    suspended_with_reason = filter_counts(
        _count_normalised_values(staged, STATUS, REASON),
        rows.is_suspended() & F.isnotnull(REASON),
    )
    reason_counts = group_aggregate(
        suspended_with_reason, [F.col(REASON).alias("reason")], applicants=row_count()
    )
    return top_k(reason_counts, [F.desc("applicants"), "reason"], k).select(
        "reason",
        "place",
        short_label("reason", max_length=label_length).alias("short_label"),
        "applicants",
    )


def division_rates(staged: DataFrame) -> DataFrame:
    """Compute active, eKYC completion and transfer success rates per division, lowest active rate first."""
    return group_aggregate(
        drop_null_entries(
            _count_normalised_values(
                staged, "division", STATUS, "ekyc_status", "dbt_transfer_status"
            ),
            "division",
        ),
        ["division"],
        applicants=row_count(),
        active_rate=_rate(rows.is_active()),
        ekyc_rate=_rate(rows.ekyc_completed()),
        dbt_rate=_rate(rows.transfer_credited()),
    ).orderBy("active_rate", "division")


def fraud_crosstab(staged: DataFrame) -> DataFrame:
    """Cross-tabulate fraud cases by their observed channels and fraud types, including empty cells."""
    keys = ("application_mode", "fraud_type_detected")
    return crosstab_cells(
        filter_counts(_count_normalised_values(staged, *keys), rows.is_fraud()),
        *keys,
        "fraud_cases",
    )


def channel_rates(staged: DataFrame) -> DataFrame:
    """Compute fraud and suspension rates per channel, highest fraud rate first. Blank fraud types are not fraud."""
    return group_aggregate(
        drop_null_entries(
            _count_normalised_values(
                staged, "application_mode", STATUS, "fraud_type_detected"
            ),
            "application_mode",
        ),
        ["application_mode"],
        total=row_count(),
        fraud_cases=row_count(rows.is_fraud()),
        suspended=row_count(rows.is_suspended()),
        fraud_rate=_rate(rows.is_fraud()),
        suspension_rate=_rate(rows.is_suspended()),
    ).orderBy(F.desc("fraud_rate"), "application_mode")


def caste_active_rate(staged: DataFrame, threshold: float = 74) -> DataFrame:
    """Compute the active rate and mean income per caste category, flagging rates below ``threshold``."""
    caste_column = "caste_category"
    summary = (
        staged
        if "income_sum" in staged.columns
        else summarise(staged, caste_column, STATUS)
    )
    cleaned = read_leniently(
        summary, caste_column, STATUS, carry=["frequency", "income_sum", "incomes"]
    )
    total_count = row_count()
    active_count = row_count(rows.is_active())
    return group_aggregate(
        drop_null_entries(cleaned, caste_column),
        [caste_column],
        total=total_count,
        active=active_count,
        active_rate=unrounded_percent(active_count, total_count),
        below_threshold=active_count * 100 < total_count * threshold,
        avg_income=F.try_divide(F.sum("income_sum"), F.sum("incomes")),
    )


def marital_by_status(staged: DataFrame) -> DataFrame:
    """Cross-tabulate marital status by application status, ranked by ascending row total, with shortened labels."""
    counts = crosstab(
        _count_normalised_values(staged, "marital_status", STATUS),
        "marital_status",
        STATUS,
        _STATUS_COLUMNS,
    )
    return add_surrogate_key(counts, ["row_total", "marital_status"], "place").select(
        "marital_status",
        short_label("marital_status", cut_at="(").alias("short_label"),
        F.col("place").cast("int"),
        *_STATUS_COLUMNS,
        "row_total",
    )


def bank_rates(
    staged: DataFrame, min_rows: int = 500, threshold: float = 85
) -> DataFrame:
    """Compute transfer success and unlinked rates for banks with over ``min_rows`` active applicants, worst first."""
    account_counts = _count_normalised_values(
        staged, "bank_name", STATUS, "dbt_transfer_status", "aadhaar_bank_linked_npci"
    )
    credited_count = row_count(rows.transfer_credited())
    bank_metrics = group_aggregate(
        filter_counts(account_counts, rows.is_active() & F.isnotnull("bank_name")),
        ["bank_name"],
        total=row_count(),
        dbt_success=credited_count,
        npci_gap=row_count(rows.account_unlinked()),
        dbt_rate=_rate(rows.transfer_credited()),
        npci_rate=_rate(rows.account_unlinked()),
        below_threshold=credited_count * 100 < row_count() * threshold,
    )
    return bank_metrics.where(F.col("total") > min_rows).orderBy(
        "dbt_rate", "bank_name"
    )


def ekyc_by_area(staged: DataFrame) -> DataFrame:
    """Cross-tabulate area type by eKYC status."""
    counts = crosstab(
        _count_normalised_values(staged, "area_type", "ekyc_status"),
        "area_type",
        "ekyc_status",
        _EKYC_COLUMNS,
    )
    return counts.withColumn(
        "other_status", F.col("row_total") - sum(map(F.col, _EKYC_COLUMNS))
    ).drop("row_total")


def payment_runs(staged_installments: DataFrame) -> DataFrame:
    """Return beneficiaries paid and cumulative disbursement for each staged payment run, including drafts."""
    columns = (
        "installment_no",
        "amount_per_beneficiary_rs",
        "beneficiaries_paid",
        "cumulative_disbursed_cr_rs",
    )
    runs = staged_installments.select(
        alias_columns({name: INSTALLMENTS[name].comparable for name in columns})
    )
    return with_chart_annotations(runs).orderBy("installment_no")


def daily_applications(staged: DataFrame) -> DataFrame:
    """Count daily applications, with the campaign phase and a centred 7-day rolling mean that skips empty days."""
    date_column = "application_date"
    daily_counts = group_aggregate(
        drop_null_entries(_count_normalised_values(staged, date_column), date_column),
        [date_column],
        applications=row_count(),
    )
    return daily_counts.withColumns(
        {
            "rolling_7d": centred_mean("applications", Window.orderBy(date_column)),
            "phase": bucketize(date_column, scheme.CAMPAIGN_PHASES),
        }
    )


def correlations(staged: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of age, income, monthly benefit, installments and amount received."""
    columns = (AGE, INCOME, "monthly_benefit_rs", INSTALLMENTS_RECEIVED, AMOUNT)
    return correlation_matrix(read_leniently(staged, *columns), columns)
