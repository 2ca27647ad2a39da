-- Every staged value, trimmed, with its problem if it has one and otherwise its value in a form that casts cleanly.
-- Exact copies within a table share a row_no and stand here once; copies says how many there are.
-- uses: declared_columns
WITH staged_rows AS (
    SELECT row_number() OVER (PARTITION BY table_name ORDER BY fields) AS row_no, table_name, fields, count(*) AS copies
    FROM (
        SELECT 'raw_beneficiaries' AS table_name, to_json(r) AS fields FROM raw_beneficiaries AS r
        UNION ALL SELECT 'raw_districts', to_json(r) FROM raw_districts AS r
        UNION ALL SELECT 'raw_installments', to_json(r) FROM raw_installments AS r
        UNION ALL SELECT 'raw_budgets', to_json(r) FROM raw_budgets AS r
    )
    GROUP BY table_name, fields
),
cells AS (
    SELECT row_no, table_name, copies, nullif(trim(map_values(named)[1], ' '), '') AS row_key,
           unnest(map_keys(named)) AS column_name, trim(unnest(map_values(named)), ' ') AS stored
    FROM (SELECT *, fields::MAP(VARCHAR, VARCHAR) AS named FROM staged_rows)
),
declared AS (
    SELECT *, nullif(if(column_name = 'approx_urban_pct', trim(replace(stored, '%', ''), ' '), stored), '') AS written
    FROM cells JOIN declared_columns USING (table_name, column_name)
),
parsed AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN written
        WHEN kind = 'date' THEN CASE
            WHEN contains(written, '0000') THEN NULL
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
            WHEN regexp_full_match(written, '\d\d?-\d\d?-\d{4}') THEN try_strptime(written, '%d-%m-%Y')
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%d/%m/%Y')
        END::DATE::VARCHAR
        WHEN NOT regexp_full_match(written, '[+-]?\d+(\.\d+)?') THEN NULL
        WHEN kind = 'decimal(3,1)' THEN try_cast(written AS DECIMAL(3, 1))::VARCHAR
        WHEN kind = 'decimal(4,2)' THEN try_cast(written AS DECIMAL(4, 2))::VARCHAR
        WHEN kind = 'decimal(5,1)' THEN try_cast(written AS DECIMAL(5, 1))::VARCHAR
        WHEN kind = 'decimal(8,2)' THEN try_cast(written AS DECIMAL(8, 2))::VARCHAR
        WHEN kind = 'decimal(10,2)' THEN try_cast(written AS DECIMAL(10, 2))::VARCHAR
        WHEN regexp_matches(written, '\.\d*[1-9]') THEN NULL
        WHEN try_cast(split_part(written, '.', 1) AS HUGEINT) BETWEEN if(kind = 'signed', -size - 1, 0) AND size
            THEN split_part(written, '.', 1)::HUGEINT::VARCHAR
    END AS value
    FROM declared
)
SELECT row_no, table_name, copies, row_key, column_name, stored, written, value, CASE
    WHEN written IS NULL AND column_name IN ('suspension_rejection_reason', 'first_payment_date', 'grievance_type',
        'actual_spent_cr_rs', 'utilisation_pct', 'fraud_type_detected', 'grievance_filed') THEN NULL
    WHEN written IS NULL THEN 'missing'
    WHEN value IS NULL THEN 'unreadable'
    WHEN kind = 'text' AND length(written) > size THEN 'too_long'
END AS problem, CASE
    WHEN column_name = 'area_type' THEN lower(value) NOT IN ('urban', 'rural')
    WHEN column_name = 'declared_gender' THEN lower(value) NOT IN ('female', 'male')
    WHEN column_name = 'age_at_application' THEN value::INT NOT BETWEEN 21 AND 65
    WHEN column_name = 'annual_family_income_rs' THEN value::INT NOT BETWEEN 0 AND 500000
    WHEN column_name = 'monthly_benefit_rs' THEN value::INT NOT IN (500, 1500)
    WHEN kind = 'text' AND size = 3 THEN lower(value) NOT IN ('yes', 'no')
END IS TRUE AS breaks_check
FROM parsed
