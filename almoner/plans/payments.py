"""Reconcile payments against treasury figures and compare projected costs with the budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.numbers import safe_ratio, sum_if
from almoner.functions.predicates import any_of
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.frequencies import build_frequency_table, row_count
from almoner.operators.lookups import join_lookup
from almoner.plans.conditions import AMOUNT, INSTALLMENTS_RECEIVED, has_status

BENEFIT = "monthly_benefit_rs"
STATUSES_BY_SCENARIO = {
    "active": (scheme.ACTIVE,),
    "with_unverified": (scheme.ACTIVE, scheme.SUSPENDED_PENDING),
    "with_all_waiting": (
        scheme.ACTIVE,
        scheme.SUSPENDED_PENDING,
        scheme.PENDING_APPROVAL,
    ),
}

_PEOPLE, _PER_RECORDS = scheme.PEOPLE_PER_RECORD.as_integer_ratio()


def with_payments(register: DataFrame, installments: DataFrame) -> DataFrame:
    """Build each record's ``payments`` array: one run per installment received, from its first payment date on."""
    join_key = "first_payment_date"
    run_struct = F.struct("credit_date", "installment_no", "amount_per_beneficiary_rs")
    # Installment numbers range from 0 to 255, so the collected array is bounded.
    schedule = installments.agg(F.sort_array(F.collect_list(run_struct))).scalar()
    first_payment_dates = (
        register.select(join_key).distinct().withColumn("schedule", schedule)
    )
    eligible_runs = F.filter("schedule", lambda run: run.credit_date >= F.col(join_key))
    runs_lookup = first_payment_dates.select(join_key, eligible_runs.alias("runs"))

    def build_payment(run: Column) -> Column:
        numerator = F.col(BENEFIT).cast("bigint") * run.amount_per_beneficiary_rs
        amount = safe_ratio(
            numerator, F.lit(scheme.STANDARD_BENEFIT_RS), places=0, digits=18
        ).cast("bigint")
        return F.struct(
            run.installment_no.alias("installment_no"), amount.alias("amount_rs")
        )

    paid_runs = F.slice(
        "runs", 1, F.greatest(F.col(INSTALLMENTS_RECEIVED).cast("int"), F.lit(0))
    )
    return join_lookup(register, runs_lookup, [join_key]).select(
        "record_id",
        "beneficiary_id",
        AMOUNT,
        F.transform(paid_runs, build_payment).alias("payments"),
    )


def ledger(record_payments: DataFrame) -> DataFrame:
    """Explode ``payments`` into one row per record and payment run, with the amount paid."""
    exploded = record_payments.select(
        "record_id",
        "beneficiary_id",
        F.size("payments").alias("count"),
        F.posexplode("payments"),
    )
    position_flags = (F.col("pos") == 0).alias("is_first"), (
        F.col("pos") == F.col("count") - 1
    ).alias("is_last")
    return exploded.select("record_id", "beneficiary_id", "col.*", *position_flags)


def unbalanced_records(record_payments: DataFrame) -> DataFrame:
    """Return records whose payments do not sum to the total reported in the register."""
    total = F.aggregate(
        "payments.amount_rs", F.lit(0).cast("bigint"), lambda acc, amount: acc + amount
    )
    with_total = record_payments.select(
        "record_id", "beneficiary_id", AMOUNT, total.alias("ledger_rs")
    )
    return with_total.where(F.col("ledger_rs") != F.col(AMOUNT))


def run_reconciliation(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Reconcile each payment run. Gaps are population-scaled ledger totals minus the run's reported totals."""
    measures = {
        "records_paid": F.count("*"),
        "first_payments": F.count_if("is_first"),
        "last_payments": F.count_if("is_last"),
        "ledger_rs": F.sum("amount_rs"),
    }
    runs = installments.join(
        group_aggregate(payments, ["installment_no"], **measures),
        "installment_no",
        "left",
    )
    estimated_beneficiaries = F.col("records_paid") * F.lit(scheme.PEOPLE_PER_RECORD)
    estimated_amount = _scale_to_population_crore(F.col("ledger_rs"))
    return (
        runs.fillna(0, list(measures))
        .select(
            "installment_no",
            "credit_date",
            *measures,
            (estimated_beneficiaries - F.col("beneficiaries_paid"))
            .cast("decimal(22,1)")
            .alias("people_gap"),
            estimated_amount.alias("estimated_cr_rs"),
            (estimated_amount - F.col("total_disbursed_cr_rs")).alias(
                "money_gap_cr_rs"
            ),
        )
        .orderBy("credit_date", "installment_no")
    )


def budget_outlook(
    register: DataFrame,
    budgets: DataFrame,
    benefit_amounts: Sequence[int] = (
        scheme.STANDARD_BENEFIT_RS,
        scheme.ANNOUNCED_BENEFIT_RS,
    ),
) -> DataFrame:
    """Compare each year's budget with the projected cost for every scenario and standard benefit amount.

    Beneficiaries on a non-standard benefit keep their current amount.
    """
    is_standard = F.col(BENEFIT) == scheme.STANDARD_BENEFIT_RS

    def aggregate_scenario(name: str, statuses: Sequence[str]) -> Column:
        in_scenario = any_of(map(has_status, statuses))
        measures = {
            "records": row_count(in_scenario),
            "standard_records": row_count(in_scenario & is_standard),
            "other_rs": sum_if(
                in_scenario & ~is_standard, F.col(BENEFIT) * F.col("frequency")
            ),
        }
        return F.struct(
            F.lit(name).alias("roll"),
            *[F.zeroifnull(value).alias(key) for key, value in measures.items()],
        )

    scenario_totals = build_frequency_table(
        register, "application_status", BENEFIT
    ).agg(
        F.array(
            *map(
                aggregate_scenario, STATUSES_BY_SCENARIO, STATUSES_BY_SCENARIO.values()
            )
        )
    )
    budget_scenarios = budgets.withColumn("rolls", scenario_totals.scalar()).select(
        "*", F.inline("rolls")
    )
    monthly_rs = F.col("standard_records") * F.col("standard_benefit_rs") + F.col(
        "other_rs"
    )
    cost = _scale_to_population_crore(monthly_rs * F.col("months_operational"))
    budget = F.col("budget_allocated_cr_rs")
    months_funded = safe_ratio(
        budget,
        monthly_rs * _PEOPLE,
        places=2,
        digits=20,
        factor=scheme.CRORE * _PER_RECORDS,
    )
    return budget_scenarios.withColumn(
        "standard_benefit_rs", F.explode(F.lit(list(benefit_amounts)))
    ).select(
        "fiscal_year",
        "roll",
        "standard_benefit_rs",
        "records",
        cost.alias("cost_cr_rs"),
        (budget - cost).alias("headroom_cr_rs"),
        months_funded.alias("months_funded"),
    )


def _scale_to_population_crore(amount_rs: Column) -> Column:
    """Scale a rupee amount from sample records to the population they represent, in crore."""
    return safe_ratio(
        amount_rs,
        F.lit(scheme.CRORE * _PER_RECORDS),
        places=2,
        digits=18,
        factor=_PEOPLE,
    )
