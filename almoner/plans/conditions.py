"""Predicates and buckets shared by reports. Predicates are case-insensitive and return null for null input."""

from pyspark.sql import Column

from almoner.functions.predicates import bucketize, is_label, starts_with
from almoner.model import scheme

AGE = "age_at_application"
INCOME = "annual_family_income_rs"
INSTALLMENTS_RECEIVED = "installments_received"
AMOUNT = "total_amount_received_rs"
REASON = "suspension_rejection_reason"


def has_status(status: str) -> Column:
    """Match the given application status or any of its legacy aliases."""
    legacy_aliases = [
        alias
        for alias, label in scheme.LEGACY_STATUS_ALIASES.items()
        if label == status
    ]
    return is_label("application_status", status, *legacy_aliases)


def is_active() -> Column:
    return has_status(scheme.ACTIVE)


def is_suspended() -> Column:
    """Match either of the two current suspension statuses, excluding legacy aliases."""
    return is_label(
        "application_status", scheme.SUSPENDED_INELIGIBLE, scheme.SUSPENDED_PENDING
    )


def in_any_suspension() -> Column:
    """Match any status that starts with "Suspended", including unknown labels."""
    return starts_with("application_status", scheme.SUSPENDED_PREFIX)


def has_fraud_type(fraud_type: str) -> Column:
    return is_label("fraud_type_detected", fraud_type)


def is_fraud() -> Column:
    """Match any detected fraud, including unknown fraud types."""
    return ~has_fraud_type(scheme.NO_FRAUD)


def has_ekyc_status(status: str) -> Column:
    return is_label("ekyc_status", status)


def ekyc_completed() -> Column:
    return has_ekyc_status(scheme.EKYC_COMPLETED)


def transfer_credited() -> Column:
    return is_label("dbt_transfer_status", scheme.TRANSFER_CREDITED)


def transfer_failed() -> Column:
    """Match bank transfers that failed for any reason. Transfers on hold count as neither failed nor credited."""
    return starts_with("dbt_transfer_status", scheme.TRANSFER_FAILED_PREFIX)


def account_linked() -> Column:
    """Match bank accounts linked to the national id (Aadhaar)."""
    return is_label("aadhaar_bank_linked_npci", scheme.YES)


def account_unlinked() -> Column:
    return is_label("aadhaar_bank_linked_npci", scheme.NO)


def filed_grievance() -> Column:
    return is_label("grievance_filed", scheme.YES)


def on_second_scheme() -> Column:
    return is_label("also_on_namo_shetkari_scheme", scheme.YES)


def age_group() -> Column:
    return bucketize(AGE, scheme.AGE_GROUPS, scheme.LAST_AGE_GROUP).alias("age_group")


def income_band() -> Column:
    return bucketize(INCOME, scheme.INCOME_BANDS, scheme.LAST_INCOME_BAND).alias(
        "income_band"
    )
