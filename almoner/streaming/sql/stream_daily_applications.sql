-- uses: lenient_applicants
SELECT application_date, district, count(*) AS rows_received, count(DISTINCT application_id) AS applications
FROM lenient_applicants
WHERE application_id IS NOT NULL AND application_date IS NOT NULL
GROUP BY ALL
