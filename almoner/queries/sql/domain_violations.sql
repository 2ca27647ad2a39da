-- uses: staged_values
SELECT row_key AS beneficiary_id, column_name, stored AS bad_value
FROM (SELECT *, unnest(range(copies)) FROM staged_values WHERE breaks_check)
