-- Every staged row as a map v from column name to value, and whether each of its values is valid on its own.
-- uses: staged_values
SELECT table_name, v, is_valid, unnest(range(copies)) AS copy_no
FROM (
    SELECT table_name, copies, map_from_entries(list((column_name, value))) AS v,
           bool_and(problem IS NULL AND NOT breaks_check) AS is_valid
    FROM staged_values
    GROUP BY table_name, row_no, copies
)
