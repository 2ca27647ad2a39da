-- uses: staged_values
SELECT table_name, row_key, column_name
FROM (SELECT *, unnest(range(copies)) FROM staged_values WHERE problem = 'missing')
