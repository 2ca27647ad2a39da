-- uses: staged_values, load_districts, load_budgets
WITH runs AS (
    SELECT *, year(try_cast(value AS DATE) - INTERVAL 3 MONTH) AS first_year,
           printf('%d-%02d', first_year, (first_year + 1) % 100) AS fiscal_year
    FROM staged_values
    WHERE column_name = 'credit_date' AND value IS NOT NULL
),
orphans AS (
    SELECT table_name, row_key, value AS missing_parent, copies FROM staged_values
    WHERE table_name = 'raw_beneficiaries' AND column_name = 'district' AND value IS NOT NULL
      AND lower(value) NOT IN (SELECT lower(district) FROM load_districts)
    UNION ALL
    SELECT table_name, row_key, fiscal_year, copies FROM runs ANTI JOIN load_budgets USING (fiscal_year)
)
SELECT table_name, row_key, missing_parent FROM (SELECT *, unnest(range(copies)) FROM orphans)
