-- The declaration of every staged column. size is a text's greatest length, or the largest whole number.
SELECT table_name, unnest(column_names) AS column_name, kind, size::HUGEINT AS size
FROM (VALUES
    ('raw_beneficiaries', ['family_member_govt_employee', 'income_tax_payer_in_family', 'also_on_namo_shetkari_scheme',
                           'hamipatra_declaration_submitted', 'aadhaar_bank_linked_npci',
                           'grievance_filed'], 'text', 3),
    ('raw_beneficiaries', ['area_type', 'declared_gender'], 'text', 10),
    ('raw_beneficiaries', ['ifsc_code'], 'text', 15),
    ('raw_beneficiaries', ['application_id', 'aadhaar_number_masked', 'bank_account_masked'], 'text', 20),
    ('raw_beneficiaries', ['beneficiary_id', 'caste_category', 'ekyc_status'], 'text', 30),
    ('raw_beneficiaries', ['division', 'ration_card_type', 'fraud_type_detected', 'dbt_transfer_status'], 'text', 40),
    ('raw_beneficiaries', ['application_status'], 'text', 50),
    ('raw_beneficiaries', ['application_mode', 'district', 'marital_status', 'domicile_proof_type',
                           'income_proof_submitted', 'bank_name', 'grievance_type'], 'text', 60),
    ('raw_beneficiaries', ['taluka_ward_anganwadi', 'suspension_rejection_reason'], 'text', 100),
    ('raw_beneficiaries', ['application_date', 'first_payment_date'], 'date', NULL),
    ('raw_beneficiaries', ['age_at_application', 'installments_received'], 'unsigned', 255),
    ('raw_beneficiaries', ['birth_year_approx', 'monthly_benefit_rs'], 'signed', 32767),
    ('raw_beneficiaries', ['annual_family_income_rs', 'total_amount_received_rs'], 'signed', 2147483647),
    ('raw_districts', ['district'], 'text', 60),
    ('raw_districts', ['division'], 'text', 40),
    ('raw_districts', ['estimated_real_beneficiaries'], 'text', 20),
    ('raw_districts', ['approx_urban_pct'], 'unsigned', 255),
    ('raw_districts', ['fraud_risk_score'], 'decimal(3,1)', NULL),
    ('raw_districts', ['synthetic_male_fraud_cases', 'synthetic_govt_emp_cases'], 'signed', 32767),
    ('raw_districts', ['synthetic_total_applications', 'synthetic_active', 'synthetic_suspended_ineligible',
                       'synthetic_suspended_pending', 'synthetic_pending_approval', 'synthetic_dual_scheme'],
     'signed', 2147483647),
    ('raw_districts', ['synthetic_total_disbursed_rs'], 'signed', 9223372036854775807),
    ('raw_installments', ['installment_no'], 'unsigned', 255),
    ('raw_installments', ['credit_date'], 'date', NULL),
    ('raw_installments', ['period_covered'], 'text', 40),
    ('raw_installments', ['amount_per_beneficiary_rs'], 'signed', 32767),
    ('raw_installments', ['beneficiaries_paid'], 'signed', 2147483647),
    ('raw_installments', ['notes'], 'text', 200),
    ('raw_installments', ['total_disbursed_cr_rs'], 'decimal(8,2)', NULL),
    ('raw_installments', ['cumulative_disbursed_cr_rs'], 'decimal(10,2)', NULL),
    ('raw_budgets', ['fiscal_year'], 'text', 7),
    ('raw_budgets', ['budget_allocated_cr_rs', 'actual_spent_cr_rs'], 'signed', 2147483647),
    ('raw_budgets', ['utilisation_pct'], 'decimal(5,1)', NULL),
    ('raw_budgets', ['avg_active_beneficiaries_cr'], 'decimal(4,2)', NULL),
    ('raw_budgets', ['months_operational'], 'unsigned', 255),
    ('raw_budgets', ['installments_released'], 'text', 50),
    ('raw_budgets', ['key_events'], 'text', 400)
) AS declared(table_name, column_names, kind, size)
