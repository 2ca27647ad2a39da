SELECT *, rows_loaded = expected_rows AS as_expected
FROM (
    SELECT 'raw_beneficiaries', count(*), 500000::BIGINT, 37 FROM raw_beneficiaries
    UNION ALL SELECT 'raw_installments', count(*), 17, 8 FROM raw_installments
    UNION ALL SELECT 'raw_districts', count(*), 36, 14 FROM raw_districts
    UNION ALL SELECT 'raw_budgets', count(*), 3, 8 FROM raw_budgets
) AS counts(table_name, rows_loaded, expected_rows, column_count)
