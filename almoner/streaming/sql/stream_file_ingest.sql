-- The well-formed lines stand in for the staged table. Their first column, and so their row_key, is the line's id.
-- uses: well_formed_lines as raw_beneficiaries, typed_applicants, load_districts
SELECT line_id, file_name,
       CASE WHEN len(fields) <> 37 THEN 'malformed'
            WHEN (lower(district) IN (SELECT lower(district) FROM load_districts)) IS NOT TRUE THEN 'unknown_district'
            WHEN NOT is_valid OR breaks_rule THEN 'invalid'
            ELSE 'loaded' END AS outcome,
       beneficiary_id
FROM split_lines LEFT JOIN typed_applicants ON row_key = line_id::VARCHAR
WHERE line_no <> 1
