-- uses: staged_values
SELECT table_name, row_key, column_name, problem, stored AS bad_value
FROM (SELECT *, unnest(range(copies)) FROM staged_values WHERE problem IN ('unreadable', 'too_long'))
