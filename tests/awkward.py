"""Small input tables that cover edge cases. All values are synthetic, and many are deliberately corrupted."""

import random
from datetime import date, timedelta

from almoner.model import scheme
from almoner.model.spec import DATE
from almoner.model.tables import BENEFICIARIES
from tests import made_up

BLANKS = [None, "", "   "]
EDGE_CASE_NUMBERS = "0 -0 +21 021 65.00 66 20 255 256 -1 500 1500.0 12.5 1,500 1e3 .5 5. ٣٠ 32768 250000 500001".split()
EDGE_CASE_NUMBERS += [
    "2147483647",
    "-2147483648",
    "2147483648",
    "9" * 45,
    "30\t",
    "3 0",
    "NaN",
]
EDGE_CASE_DATES = "1/7/2024 15-10-2024 2024-10-16 29/02/2024 29-02-2023 31-09-2024 2024-7-1 1-7/2024 2024 1900-01-01".split()
EDGE_CASE_DATES += [
    "0001-01-01",
    "0000-01-01",
    "1/1/0000",
    "31/12/9999",
    "10-10-1582",
    "2024-07-01T00",
    "2024-07-01\t",
]
EDGE_CASE_TEXT = [
    "\t",
    " ",
    "None",
    "null",
    "#note",
    "back\\slash",
    'say "no", twice',
    "🙂" * 25,
    "é" * 61,
    "x" * 3000,
]

CHOICES = {
    "application_mode": ["Web", "Kiosk (Assisted)", "Post"],
    "district": [
        "Northam",
        "Northam",
        "Southam",
        "Écluse",
        "Ecluse",
        "Nopeople",
        "Twice",
        "Overbuilt",
    ],
    "division": ["Upland", "Lowland"],
    "area_type": ["Urban", "Rural"],
    "taluka_ward_anganwadi": ["Ward 1", "Ward 2", "Ward 3", "Ward 4", "Ward 5"],
    "age_at_application": [21, 30, 31, 33, 35, 36, 40, 41, 60, 61, 65],
    "marital_status": ["Married", "Single (one per family)", "(unknown)"],
    "caste_category": ["Group A", "Group B"],
    "annual_family_income_rs": [
        0,
        49_999,
        50_000,
        60_001,
        65_535,
        65_536,
        70_000,
        99_999,
        100_000,
        200_000,
        250_000,
    ],
    "ration_card_type": [*scheme.RATION_CARDS[:2], *scheme.LEGACY_CARD_ALIASES],
    "bank_name": ["First Bank", 'The "Second" Bank'],
    "aadhaar_bank_linked_npci": ["Yes", "Yes", "No"],
    "ekyc_status": [*scheme.EKYC_STATES, "Completed", "Completed", "Completed"],
    "application_status": [
        *scheme.STATUSES,
        *scheme.LEGACY_STATUS_ALIASES,
        "Active",
        "Active",
        "Active",
        "Suspended?",
    ],
    "suspension_rejection_reason": [
        None,
        "Duplicate eKYC",
        "INCOME too high",
        "eKYC",
        "Pension, no domicile",
        "🙂" * 41,
    ],
    "fraud_type_detected": [*scheme.FRAUD_TYPES, "None", "None", "None", "Forged"],
    "monthly_benefit_rs": [500, 1500],
    "installments_received": [0, 0, 1, 5, 17],
    "total_amount_received_rs": [0, 1500, 3000, 3001, 25_500],
    "dbt_transfer_status": [
        "Credited Successfully",
        "Credited Successfully",
        "Failed - closed",
        "Not failed",
    ],
    "first_payment_date": [
        None,
        date(2024, 6, 1),
        date(2024, 9, 8),
        date(2024, 9, 9),
        date(2026, 1, 1),
    ],
    "grievance_filed": ["Yes", "No"],
    "declared_gender": ["Female", "Female", "Male"],
    "family_member_govt_employee": ["No", "No", "Yes"],
    "income_tax_payer_in_family": ["No", "No", "Yes"],
    "also_on_namo_shetkari_scheme": ["No", "No", "Yes"],
}
EXTREME_VALUES = {
    "application_date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2023, 8, 1),
        date(9999, 12, 31),
    ],
    "application_status": ["Active ", "", "a/b=c"],
    "area_type": ["Coastal"],
    "district": [" Northam"],
    "age_at_application": [0, 20, 66, 255],
    "annual_family_income_rs": [-(2**31), -7, 2**31 - 1],
    "total_amount_received_rs": [-(2**31), -1500, 2**31 - 1, 2**31 - 1],
}


def tables(seed, people=500):
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    register_rows = [
        _inject_extreme_values(rng, _make_person(rng, i, people))
        | {"record_id": 3 * i - 50}
        for i in range(people)
    ]
    staged_rows = [
        _corrupt_row(rng, _make_person(rng, i, people))
        for i in range(people // 2, 2 * people)
    ]
    redelivered_rows = [made_up.stringify_record(row) for row in register_rows[:80]]
    return {
        "beneficiary_register": register_rows,
        "raw_beneficiaries": [
            *staged_rows,
            *redelivered_rows,
            *rng.sample(staged_rows, 15),
            {},
            {},
        ],
        "beneficiary_file_lines": _make_file_lines(rng, people),
        "beneficiary_updates": _make_updates(rng, people),
        "raw_districts": _make_districts(),
        "raw_installments": _make_installments(),
        "raw_budgets": _make_budgets(),
    }


def _make_person(rng, index, people):
    row = made_up.record(
        index, **{name: rng.choice(values) for name, values in CHOICES.items()}
    )
    row["application_date"] = date(2024, 6, 28) + timedelta(days=rng.randrange(115))
    for name in (
        "beneficiary_id",
        "application_id",
        "bank_account_masked",
        "aadhaar_number_masked",
    ):
        if rng.random() < (0.04 if name.endswith("_id") else 0.4):
            row[name] = made_up.record(
                rng.randrange(people if name != "aadhaar_number_masked" else 9)
            )[name]
    return {
        name: value.upper() if isinstance(value, str) and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _inject_extreme_values(rng, row):
    return row | {
        name: rng.choice(values)
        for name, values in EXTREME_VALUES.items()
        if rng.random() < 0.03
    }


def _corrupt_row(rng, typed_row):
    row = made_up.stringify_record(typed_row)
    for field in BENEFICIARIES.fields:
        if rng.random() < (0.008 if field.is_text else 0.08):
            edge_cases = (
                EDGE_CASE_TEXT
                if field.is_text
                else EDGE_CASE_DATES if field.kind is DATE else EDGE_CASE_NUMBERS
            )
            row[field.name] = rng.choice(edge_cases + BLANKS)
        if row[field.name] and rng.random() < 0.05:
            row[field.name] = f"  {row[field.name]} "
    return row


def _make_file_lines(rng, people):
    complete = [
        made_up.csv_line(_corrupt_row(rng, _make_person(rng, i, people)))
        for i in range(300)
    ]
    truncated = [line[: rng.randrange(1, 150)] for line in complete]
    base_line = made_up.csv_line(made_up.make_applicant(900))
    edge_cases = [
        None,
        "",
        " ",
        complete[0],
        complete[1] + ",",
        "," * 36,
        base_line + '"cut, ""here',
        base_line + '""',
    ]
    files = {
        "plain.csv": [made_up.HEADER, *complete[:200], *truncated[:9], *edge_cases],
        "PLAIN.csv": ["id,,short header", *complete[200:250], *truncated[:100]],
        "ruined.csv": [made_up.HEADER + ",extra", *complete[250:290], *truncated[:101]],
        "headless.csv": [None, *complete[290:]],
        "header_only.csv": [made_up.HEADER],
    }
    second_header = {
        "line_id": 9999,
        "file_name": "plain.csv",
        "line_no": 1,
        "line_text": "later,header",
    }
    return [*made_up.make_file_line_rows(files), second_header]


def _make_updates(rng, people):
    update_columns = (
        "application_status",
        "suspension_rejection_reason",
        "ekyc_status",
        "dbt_transfer_status",
        "bank_name",
    )
    updates = [
        made_up.update(
            update_id,
            rng.choice(
                [
                    "B-1",
                    "b-1",
                    "B-1 ",
                    None,
                    *[f"B-{rng.randrange(2 * people)}"] * 2,
                    f"b-{rng.randrange(30)}",
                ]
            ),
            rng.randrange(-40, 40) * 3600 + rng.choice([0, 0, -0.000001, 30]),
            **{
                name: rng.choice([None, None, *CHOICES[name], "ACTIVE"])
                for name in update_columns
            },
        )
        for update_id in rng.sample(range(5000), 1200)
    ]
    return updates + rng.sample(updates, 100)


def _make_districts():
    return [
        made_up.district(" Northam "),
        made_up.district(
            "SOUTHAM",
            approx_urban_pct=" 1%00 %",
            fraud_risk_score="-0.05",
            division="Lowland",
        ),
        made_up.district(
            "Écluse", approx_urban_pct="0", estimated_real_beneficiaries="~1,2,3"
        ),
        made_up.district(
            "Nopeople",
            estimated_real_beneficiaries="~0,000",
            synthetic_total_applications="0",
        ),
        made_up.district(
            "Overbuilt", approx_urban_pct="101%", synthetic_total_applications="-3"
        ),
        made_up.district("Unvisited", estimated_real_beneficiaries="about 9"),
        made_up.district("Twice"),
        made_up.district("twice", fraud_risk_score="99.95"),
        made_up.district("Signless", approx_urban_pct=" % "),
        made_up.district("Fractional", approx_urban_pct=" 4.5% "),
        made_up.district(None),
        made_up.district(""),
    ]


def _make_installments():
    return [
        made_up.make_installment(1, cumulative_disbursed_cr_rs="1234.5"),
        made_up.make_installment(2, beneficiaries_paid="2500000"),
        made_up.make_installment(
            3, beneficiaries_paid="1500000", total_disbursed_cr_rs="0.005"
        ),
        made_up.make_installment(
            4, beneficiaries_paid="0", cumulative_disbursed_cr_rs="1235.495"
        ),
        made_up.make_installment(
            7,
            beneficiaries_paid="500001",
            credit_date="31/3/2025",
            cumulative_disbursed_cr_rs="-0.4",
        ),
        made_up.make_installment(
            11, amount_per_beneficiary_rs="3000", credit_date="1-4-2025"
        ),
        made_up.make_installment(
            12, beneficiaries_paid="-2147483648", credit_date="1999-04-01"
        ),
        made_up.make_installment(13, beneficiaries_paid="2147483647"),
        made_up.make_installment(5),
        made_up.make_installment(5, installment_no="+05.0", notes=None),
        made_up.make_installment(6, credit_date="soon"),
        made_up.make_installment(8, credit_date="2026-04-01"),
        made_up.make_installment(
            9, installment_no="256", total_disbursed_cr_rs="999999.995"
        ),
        {},
    ]


def _make_budgets():
    return [
        made_up.make_budget(" 2024-25"),
        made_up.make_budget(
            "2025-26",
            budget_allocated_cr_rs="0",
            actual_spent_cr_rs="",
            utilisation_pct=None,
        ),
        made_up.make_budget("1999-00", avg_active_beneficiaries_cr="0.004"),
        made_up.make_budget("2026-27"),
        made_up.make_budget("2026-27", months_operational="many"),
        made_up.make_budget("2027-2028"),
        made_up.make_budget("Later", budget_allocated_cr_rs="-2147483648"),
    ]
