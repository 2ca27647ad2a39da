WITH columns AS (
    SELECT table_name, column_index::INT AS field_no, column_name
    FROM duckdb_columns()
    WHERE table_name IN ('raw_districts', 'raw_installments', 'raw_budgets')
),
cells AS (
    SELECT 'raw_districts' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_districts) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'raw_installments', *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_installments) ON COLUMNS(*))
    UNION ALL SELECT 'raw_budgets', * FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_budgets) ON COLUMNS(*))
)
SELECT table_name, field_no, column_name,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
       count(*) FILTER (trim(cell, ' ') <> '') AS filled_values,
       count(*) FILTER (regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_values,
       CASE WHEN filled_values = 0 THEN 'empty'
            WHEN numeric_values < filled_values THEN 'text'
            WHEN bool_or(cell LIKE '%.%') THEN 'fractional'
            ELSE 'integer' END AS inferred_type
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3
