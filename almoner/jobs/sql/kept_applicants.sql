-- The fact table without record_id, which numbers its rows in no stated order.
-- uses: screened_applicants
SELECT * EXCLUDE (is_kept) FROM screened_applicants WHERE is_kept
