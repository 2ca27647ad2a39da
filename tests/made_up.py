"""Factories for valid test rows and helpers to write them as input tables. All data is synthetic."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from almoner.model.tables import (
    BENEFICIARIES,
    FILE_LINES_SCHEMA,
    LOAD_ORDER,
    REGISTER_SCHEMA,
    UPDATES_SCHEMA,
)

SCHEMAS = {table.source_name: table.staged_schema for table in LOAD_ORDER} | {
    "beneficiary_register": REGISTER_SCHEMA,
    "beneficiary_updates": UPDATES_SCHEMA,
    "beneficiary_file_lines": FILE_LINES_SCHEMA,
}
HEADER = ",".join(BENEFICIARIES.columns)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def record(seq, **overrides):
    """Build a beneficiary register row."""
    return {
        "record_id": seq,
        "beneficiary_id": f"B-{seq}",
        "application_id": f"A-{seq}",
        "application_date": date(2024, 8, 1),
        "application_mode": "Web",
        "district": "Northam",
        "division": "Upland",
        "area_type": "Rural",
        "taluka_ward_anganwadi": "Ward 1",
        "declared_gender": "Female",
        "age_at_application": 30,
        "birth_year_approx": 1994,
        "marital_status": "Married",
        "caste_category": "Group A",
        "annual_family_income_rs": 80_000,
        "ration_card_type": "Orange (Priority Household)",
        "family_member_govt_employee": "No",
        "income_tax_payer_in_family": "No",
        "also_on_namo_shetkari_scheme": "No",
        "domicile_proof_type": "Letter",
        "income_proof_submitted": "Statement",
        "hamipatra_declaration_submitted": "Yes",
        "aadhaar_number_masked": f"XXXX-{seq}",
        "bank_name": "First Bank",
        "bank_account_masked": f"XX{seq}",
        "ifsc_code": "ZZZZ0000001",
        "aadhaar_bank_linked_npci": "Yes",
        "ekyc_status": "Completed",
        "application_status": "Active",
        "suspension_rejection_reason": None,
        "fraud_type_detected": "None",
        "monthly_benefit_rs": 1500,
        "installments_received": 2,
        "total_amount_received_rs": 3000,
        "dbt_transfer_status": "Credited Successfully",
        "first_payment_date": date(2024, 9, 1),
        "grievance_filed": "No",
        "grievance_type": None,
    } | overrides


def make_applicant(seq, **overrides):
    """Build the staged (string-typed) form of ``record(seq)``."""
    return stringify_record(record(seq)) | overrides


def stringify_record(typed_row):
    return {
        name: None if typed_row[name] is None else str(typed_row[name])
        for name in BENEFICIARIES.columns
    }


def district(name="Northam", **overrides):
    return {
        "district": name,
        "division": "Upland",
        "approx_urban_pct": "40%",
        "fraud_risk_score": "1.25",
        "synthetic_total_applications": "100",
        "synthetic_active": "70.0",
        "synthetic_suspended_ineligible": "10",
        "synthetic_suspended_pending": "10",
        "synthetic_pending_approval": "10",
        "synthetic_male_fraud_cases": "1",
        "synthetic_govt_emp_cases": "2",
        "synthetic_dual_scheme": "3",
        "synthetic_total_disbursed_rs": "300000",
        "estimated_real_beneficiaries": "~5,000",
    } | overrides


def make_installment(seq, **overrides):
    return {
        "installment_no": str(seq),
        "credit_date": str(date(2024, 7, 10) + timedelta(days=30 * seq)),
        "period_covered": "One month",
        "amount_per_beneficiary_rs": "1500",
        "beneficiaries_paid": "2000000",
        "notes": "Paid, as planned",
        "total_disbursed_cr_rs": "300",
        "cumulative_disbursed_cr_rs": str(300 * seq),
    } | overrides


def make_budget(year="2024-25", **overrides):
    return {
        "fiscal_year": year,
        "budget_allocated_cr_rs": "4000",
        "actual_spent_cr_rs": "3100.0",
        "utilisation_pct": "77.45",
        "avg_active_beneficiaries_cr": "0.215",
        "months_operational": "9",
        "installments_released": "1–8",
        "key_events": 'The "first" year, ₹40 Cr in reserve',
    } | overrides


def update(seq, beneficiary, seconds, **overrides):
    """Build an update event timestamped ``seconds`` after ``NEW_YEAR``."""
    changed_at = NEW_YEAR + timedelta(seconds=seconds)
    return {
        "update_id": seq,
        "beneficiary_id": beneficiary,
        "changed_at": changed_at,
        "received_at": changed_at,
    } | overrides


def csv_line(row):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def make_file_line_rows(files, first_id=1):
    """Build ``beneficiary_file_lines`` rows from a mapping of file name to lines."""
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines, first_id)
    ]


def to_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named input table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"part-{part_index:03d}.parquet")
    return str(data_dir)


def write_input_dataset(data_dir, **tables):
    """Write the given input tables, with valid defaults for any dimension tables not supplied."""
    dimensions = {
        "raw_districts": [district(), district("Southam")],
        "raw_installments": [make_installment(1), make_installment(2)],
        "raw_budgets": [make_budget()],
    }
    return write_tables(data_dir, **(dimensions | tables))
