-- uses: lenient_applicants
SELECT application_status, count(*) AS applicants,
       100 * count(*) / (SELECT count(*) FROM raw_beneficiaries) AS share_pct
FROM lenient_applicants
GROUP BY application_status
