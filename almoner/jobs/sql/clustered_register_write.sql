-- uses: folded_register
SELECT application_status, district, count(*) AS row_count,
       min(application_date) AS first_date, max(application_date) AS last_date,
       count(*) FILTER (is_fraud) AS fraud_cases, count(*) FILTER (is_verified) AS ekyc_completed,
       sum(amount)::BIGINT AS total_disbursed_rs
FROM folded_register
GROUP BY ALL
