-- uses: lenient_applicants
SELECT division, count(*) AS applicants,
       100 * count(*) FILTER (application_status = 'active') / count(*) AS active_rate,
       100 * count(*) FILTER (ekyc_status = 'completed') / count(*) AS ekyc_rate,
       100 * count(*) FILTER (dbt_transfer_status = 'credited successfully') / count(*) AS dbt_rate
FROM lenient_applicants
WHERE division IS NOT NULL
GROUP BY division
