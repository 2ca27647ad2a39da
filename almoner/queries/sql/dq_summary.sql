-- uses: quality_audit
SELECT status, count(*) AS check_count FROM quality_audit GROUP BY status
