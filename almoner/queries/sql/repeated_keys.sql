-- uses: staged_values
SELECT table_name, column_name AS key_column, lower(value) AS key_value, row_key,
       count(*) OVER same_key AS copies
FROM (SELECT * EXCLUDE (copies), unnest(range(copies)) FROM staged_values WHERE value IS NOT NULL)
WHERE table_name || '.' || column_name IN ('raw_beneficiaries.beneficiary_id', 'raw_beneficiaries.application_id',
    'raw_districts.district', 'raw_installments.installment_no', 'raw_budgets.fiscal_year')
WINDOW same_key AS (PARTITION BY table_name, column_name, lower(value))
QUALIFY copies > 1
