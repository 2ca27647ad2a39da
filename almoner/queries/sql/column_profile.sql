-- uses: declared_columns
WITH cells AS (
    SELECT column_name, nullif(trim(stored, ' '), '') AS value, 1 AS cell
    FROM raw_beneficiaries UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS filled_rows, count(cell) - count(value) AS blank_rows,
       count(DISTINCT value) AS distinct_spellings, count(DISTINCT lower(value)) AS distinct_values,
       max(length(value))::INT AS max_length
FROM declared_columns LEFT JOIN cells USING (column_name)
WHERE table_name = 'raw_beneficiaries'
GROUP BY column_name
