"""Labels, limits and dates of the cash-transfer scheme, shared by all rules and reports."""

from datetime import date
from decimal import Decimal

LAKH = 100_000
CRORE = 10_000_000

# Application statuses, with the aliases that older deliveries use for two of them.
ACTIVE = "Active"
SUSPENDED_INELIGIBLE = "Suspended due to Ineligibility"
SUSPENDED_PENDING = "Suspended due to Pending Verification"
PENDING_APPROVAL = "Pending Approval"
STATUSES = (ACTIVE, SUSPENDED_INELIGIBLE, SUSPENDED_PENDING, PENDING_APPROVAL)
LEGACY_STATUS_ALIASES = {
    "Suspended – Ineligible": SUSPENDED_INELIGIBLE,
    "Suspended – Pending Verification": SUSPENDED_PENDING,
}
SUSPENDED_PREFIX = "Suspended"

# Ration card types, from lowest to highest household income.
YELLOW_CARD = "Yellow (Below Poverty Line / Antyodaya)"
RATION_CARDS = (
    YELLOW_CARD,
    "Orange (Priority Household)",
    "White (Above Poverty Line)",
)
LEGACY_CARD_ALIASES = {"Yellow – BPL/Antyodaya": YELLOW_CARD}

# Electronic identity verification (eKYC) states.
EKYC_COMPLETED = "Completed"
EKYC_PENDING = "Pending"
EKYC_FAILED = "Failed / Expired"
EKYC_NOT_STARTED = "Not Started"
EKYC_STATES = (EKYC_COMPLETED, EKYC_PENDING, EKYC_FAILED, EKYC_NOT_STARTED)

# Fraud types. "None" is a literal string, not a null.
NO_FRAUD = "None"
MALE_REGISTRANT = "Male Registrant"
GOVT_EMPLOYEE = "Govt Employee in Family"
FRAUD_TYPES = (NO_FRAUD, MALE_REGISTRANT, GOVT_EMPLOYEE)

# Outcomes of the bank payment, known as a direct benefit transfer (DBT).
TRANSFER_CREDITED = "Credited Successfully"
TRANSFER_FAILED_PREFIX = "Failed"

YES, NO = "Yes", "No"
URBAN, RURAL = "Urban", "Rural"
FEMALE, MALE = "Female", "Male"

# Eligibility limits. Ranges are inclusive. Incomes at or above the cap can be loaded, but the audit flags them.
ELIGIBLE_AGE_RANGE = (21, 65)
VALID_INCOME_RANGE_RS = (0, 500_000)
INCOME_CAP_RS = 250_000

# Beneficiaries also enrolled in a second scheme get the smaller benefit. A double payment covers two full months.
SECOND_SCHEME_BENEFIT_RS = 500
STANDARD_BENEFIT_RS = 1500
ANNOUNCED_BENEFIT_RS = 2100
MONTHLY_BENEFITS_RS = (SECOND_SCHEME_BENEFIT_RS, STANDARD_BENEFIT_RS)
DOUBLE_PAYMENT_RS = 3000

# Inclusive date ranges of the enrolment campaign and its two phases.
APPLICATION_WINDOW = (date(2024, 7, 1), date(2024, 10, 15))
CAMPAIGN_PHASES = {
    1: (date(2024, 7, 1), date(2024, 8, 19)),
    2: (date(2024, 8, 20), date(2024, 10, 15)),
}

# Reporting bands as inclusive ranges. Any value outside the listed ranges falls back to the last label.
AGE_GROUPS = {
    "21–30": (21, 30),
    "31–40": (31, 40),
    "41–50": (41, 50),
    "51–60": (51, 60),
}
LAST_AGE_GROUP = "61–65"
INCOME_BANDS = {
    "Below ₹50K": (None, 49_999),
    "₹50K–1L": (50_000, 99_999),
    "₹1L–1.5L": (100_000, 149_999),
    "₹1.5L–2L": (150_000, 199_999),
}
LAST_INCOME_BAND = "₹2L–2.5L"

# Expected row counts and total payout range for a complete delivery.
EXPECTED_APPLICANTS = 500_000
EXPECTED_INSTALLMENTS = 17
EXPECTED_DISTRICTS = 36
EXPECTED_BUDGETS = 3
EXPECTED_PAYOUT_RS = (5_000_000_000, 20_000_000_000)

# Sampling weight: the statewide average number of people represented by one record.
PEOPLE_PER_RECORD = Decimal("50.6")
