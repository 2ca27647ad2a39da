-- Counted from the rows, where the report adds up districts.
-- uses: folded_register, load_districts
SELECT division, count(*) AS total_applications, count(*) FILTER (is_active) AS active_beneficiaries,
       (100000 * active_beneficiaries // count(*) * 0.001)::DECIMAL(5, 2) AS division_active_rate_pct,
       (100000 * count(*) FILTER (is_fraud) // count(*) * 0.001)::DECIMAL(5, 2) AS division_fraud_rate_pct,
       (100000 * count(*) FILTER (is_verified) // count(*) * 0.001)::DECIMAL(5, 2) AS division_ekyc_rate_pct,
       (100000 * count(*) FILTER (is_credited) // count(*) * 0.001)::DECIMAL(5, 2) AS division_dbt_rate_pct,
       (sum(amount)::BIGINT * 0.0000001)::DECIMAL(14, 2) AS total_disbursed_cr_rs,
       (100000 * count(*) FILTER (has_grievance) // count(*) * 0.001)::DECIMAL(5, 2) AS division_grievance_rate_pct,
       (rank() OVER (ORDER BY active_beneficiaries / count(*) DESC))::INT AS performance_rank
FROM folded_register
WHERE district IN (SELECT lower(district) FROM load_districts)
GROUP BY division
