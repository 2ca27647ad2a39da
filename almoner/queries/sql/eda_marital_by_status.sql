-- uses: lenient_applicants
SELECT marital_status, trim(split_part(marital_status, '(', 1), ' ') AS short_label,
       (row_number() OVER (ORDER BY count(*), marital_status))::INT AS place,
       count(*) FILTER (application_status = 'active') AS active,
       count(*) FILTER (application_status = 'suspended due to ineligibility') AS suspended_ineligible,
       count(*) FILTER (application_status = 'suspended due to pending verification') AS suspended_pending,
       count(*) FILTER (application_status = 'pending approval') AS pending_approval,
       count(*) AS row_total
FROM lenient_applicants
WHERE marital_status IS NOT NULL AND application_status IS NOT NULL
GROUP BY marital_status
