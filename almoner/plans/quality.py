"""Data quality audit with twelve checks, each reported as PASS, WARN or FAIL.

The input is typed applicant rows, either from the register or parsed leniently from staging. The audit takes two
scans regardless of the number of checks: one for the additive metrics, and one over the ids to find duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.numbers import integer_divide
from almoner.functions.predicates import any_null, classify, is_label
from almoner.functions.text import lowercase_columns, format_amount
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.ordering import sort_summary
from almoner.plans import conditions as rows
from almoner.plans.conditions import AGE, AMOUNT, INCOME, INSTALLMENTS_RECEIVED

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

CRITICAL_COLUMNS = (
    "beneficiary_id",
    "application_date",
    "district",
    "application_status",
    "monthly_benefit_rs",
)
AUDITED_COLUMNS = (
    *CRITICAL_COLUMNS,
    AGE,
    INCOME,
    INSTALLMENTS_RECEIVED,
    AMOUNT,
    "declared_gender",
    "ekyc_status",
    "fraud_type_detected",
)


@dataclass(frozen=True)
class Expectations:
    """Expected values and thresholds for the applicant audit. Ranges are inclusive."""

    rows: int = scheme.EXPECTED_APPLICANTS
    districts: int = scheme.EXPECTED_DISTRICTS
    ages: tuple[int, int] = scheme.ELIGIBLE_AGE_RANGE
    income_cap_rs: int = scheme.INCOME_CAP_RS
    tolerated_over_cap: int = 49
    window: tuple[date, date] = scheme.APPLICATION_WINDOW
    benefits_rs: tuple[int, ...] = scheme.MONTHLY_BENEFITS_RS
    payout_rs: tuple[int, int] = scheme.EXPECTED_PAYOUT_RS


SCHEME_EXPECTATIONS = Expectations()


@dataclass(frozen=True)
class Check:
    """A threshold check on one metric: PASS within ``passing``, WARN up to ``warn_up_to``, otherwise ``severity``."""

    measure: str
    name: str
    description: str
    passing: tuple[int, int] = (0, 0)
    warn_up_to: int | None = None
    severity: str = FAIL
    counts_rows: bool = True
    show: Callable[[Column], Column] = lambda actual: actual.cast("string")

    def result(self, check_id: int) -> Column:
        """Evaluate the check against its ``measure`` column and return the report row as a struct."""
        actual = F.col(self.measure)
        low, high = self.passing
        status_rules = [(actual.between(low, high), PASS)]
        if self.warn_up_to is not None:
            status_rules.append((actual <= self.warn_up_to, WARN))
        fields = {
            "check_id": F.lit(check_id),
            "check_name": F.lit(self.name),
            "check_description": F.lit(self.description),
            "expected_value": F.lit(str(low) if low == high else f"{low} to {high}"),
            "actual_value": actual,
            "actual_text": self.show(actual),
            "status": classify(status_rules, self.severity),
            "rows_affected": actual if self.counts_rows else F.lit(None),
        }
        return F.struct(*alias_columns(fields))


def build_checks(expected: Expectations) -> list[Check]:
    """Build the twelve checks in check id order."""
    start_date, end_date = expected.window
    min_age, max_age = expected.ages
    return [
        Check(
            "rows",
            "Complete delivery",
            "The table has as many rows as were sent.",
            (expected.rows, expected.rows),
        ),
        Check(
            "repeated_ids",
            "One row per person",
            "Counts the beneficiary ids that occur more than once.",
        ),
        Check(
            "bad_age",
            "Eligible age",
            f"Applicants were {min_age} to {max_age} years old when they applied.",
            show=lambda actual: F.format_string("%d out-of-range", actual),
        ),
        Check(
            "over_income_cap",
            "Income under the cap",
            f"Family income is below {expected.income_cap_rs} rupees a year.",
            warn_up_to=expected.tolerated_over_cap,
        ),
        Check(
            "outside_window",
            "Applied in time",
            f"Applications date from {start_date} to {end_date}.",
        ),
        Check(
            "bad_benefit",
            "Known benefit",
            f"The monthly benefit in rupees is one of {expected.benefits_rs}.",
        ),
        Check(
            "active_without_ekyc",
            "Active and verified",
            "Active people passed the identity check.",
            severity=WARN,
        ),
        Check(
            "paid_while_pending",
            "Unpaid until approved",
            "Nobody who awaits approval has had an installment.",
        ),
        Check(
            "gender_mismatch",
            "Fraud flag fits gender",
            "People flagged as male registrants are declared male.",
        ),
        Check(
            "districts",
            "Every district present",
            "Counts the districts that have applicants.",
            (expected.districts,) * 2,
        ),
        Check(
            "critical_nulls",
            "Critical values present",
            f"No row lacks any of {', '.join(CRITICAL_COLUMNS)}.",
        ),
        Check(
            "payout",
            "Plausible payout",
            "The rupees paid in all are of the size that the scheme expects.",
            expected.payout_rs,
            severity=WARN,
            counts_rows=False,
            show=lambda actual: format_amount(
                integer_divide(actual, F.lit(scheme.CRORE)), suffix=" Cr", grouped=False
            ),
        ),
    ]


def row_defects(expected: Expectations = SCHEME_EXPECTATIONS) -> dict[str, Column]:
    """Return the row-level violation predicates. All except ``critical_nulls`` ignore rows with null inputs."""
    return {
        "bad_age": ~F.col(AGE).between(*expected.ages),
        "over_income_cap": F.col(INCOME) >= expected.income_cap_rs,
        "outside_window": ~F.col("application_date").between(*expected.window),
        "bad_benefit": ~F.col("monthly_benefit_rs").isin(*expected.benefits_rs),
        "active_without_ekyc": rows.is_active() & ~rows.ekyc_completed(),
        "paid_while_pending": rows.has_status(scheme.PENDING_APPROVAL)
        & (F.col(INSTALLMENTS_RECEIVED) > 0),
        "gender_mismatch": rows.has_fraud_type(scheme.MALE_REGISTRANT)
        & ~is_label("declared_gender", scheme.MALE),
        "critical_nulls": any_null(*CRITICAL_COLUMNS),
    }


def dq_report(
    applicants: DataFrame, expected: Expectations = SCHEME_EXPECTATIONS
) -> DataFrame:
    """Return one row per check with its description, expected and actual values, status and affected row count."""
    additive_metrics = {
        name: F.count_if(predicate) for name, predicate in row_defects(expected).items()
    }
    additive_metrics |= {"rows": F.count("*"), "payout": F.sum(AMOUNT)}
    by_district = group_aggregate(
        applicants, lowercase_columns("district"), **additive_metrics
    )
    totals = group_aggregate(
        by_district,
        [],
        districts=F.count("district"),
        **{name: F.zeroifnull(F.sum(name)) for name in additive_metrics},
    )

    id_counts = group_aggregate(
        applicants, lowercase_columns("beneficiary_id"), copies=F.count("*")
    )
    duplicate_metrics = group_aggregate(
        id_counts,
        [],
        repeated_ids=F.count_if(F.isnotnull("beneficiary_id") & (F.col("copies") > 1)),
    )

    def evaluate_checks(metrics: DataFrame) -> DataFrame:
        results = [
            check.result(check_id)
            for check_id, check in enumerate(build_checks(expected), 1)
            if check.measure in metrics.columns
        ]
        return metrics.select(F.inline(F.array(*results)))

    return sort_summary(
        evaluate_checks(totals).unionByName(evaluate_checks(duplicate_metrics)),
        "check_id",
    )


def dq_summary(report: DataFrame) -> DataFrame:
    """Count checks by status."""
    return sort_summary(
        group_aggregate(report, ["status"], check_count=F.count("*")), "status"
    )
