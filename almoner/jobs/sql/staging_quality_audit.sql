-- uses: lenient_applicants as audited, graded_checks
SELECT *, count(*) OVER (PARTITION BY status) AS checks_with_status FROM graded_checks
