-- uses: folded_register
SELECT division, area_type, application_mode, caste_category, count(*) AS applicants,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (in_any_suspension) AS suspended, count(*) FILTER (is_fraud) AS fraud_cases,
       (100000 * active // count(*) * 0.001)::DECIMAL(5, 2) AS active_rate_pct,
       sum(amount)::BIGINT AS total_disbursed_rs, count(DISTINCT (district, taluka_ward_anganwadi)) AS wards
FROM folded_register
GROUP BY CUBE (division, area_type, application_mode, caste_category)
HAVING count(*) > 0
