-- uses: split_lines
WITH cells AS (
    SELECT file_name, unnest(range(1, 38))::INT AS field_no, trim(unnest(fields), ' ') AS value
    FROM split_lines
    WHERE line_no <> 1 AND len(fields) = 37
),
headers AS (
    SELECT file_name, fields FROM split_lines
    WHERE line_id IN (SELECT min(line_id) FROM beneficiary_file_lines WHERE line_no = 1 GROUP BY file_name)
)
SELECT file_name, field_no, fields[field_no] AS column_name,
       count(*) FILTER (value <> '') AS filled_values,
       count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?')) AS numeric_values,
       CASE WHEN filled_values = 0 THEN 'empty'
            WHEN numeric_values < filled_values THEN 'text'
            WHEN bool_or(contains(value, '.')) THEN 'fractional'
            ELSE 'integer' END AS inferred_type
FROM cells LEFT JOIN headers USING (file_name)
GROUP BY 1, 2, 3
