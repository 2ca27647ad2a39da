-- uses: kept_applicants
SELECT 'status' AS section, lower(application_status) AS label, count(*) AS row_count,
       (10000 * row_count // (SELECT count(*) FROM kept_applicants) * 0.01)::DECIMAL(5, 1) AS pct_of_total,
       NULL::BIGINT AS total_rs_disbursed
FROM kept_applicants
GROUP BY label
UNION ALL
SELECT 'fraud', lower(fraud_type_detected) AS label, count(*), NULL, sum(total_amount_received_rs)::BIGINT
FROM kept_applicants
WHERE label <> 'none'
GROUP BY label
