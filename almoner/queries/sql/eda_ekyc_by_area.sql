-- uses: lenient_applicants
SELECT area_type, count(*) FILTER (ekyc_status = 'completed') AS completed,
       count(*) FILTER (ekyc_status = 'pending') AS pending,
       count(*) FILTER (ekyc_status = 'failed / expired') AS failed_expired,
       count(*) FILTER (ekyc_status = 'not started') AS not_started,
       count(*) FILTER (ekyc_status NOT IN ('completed', 'pending', 'failed / expired', 'not started')) AS other_status
FROM lenient_applicants
WHERE area_type IS NOT NULL AND ekyc_status IS NOT NULL
GROUP BY area_type
