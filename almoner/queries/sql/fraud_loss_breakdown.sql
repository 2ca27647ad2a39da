-- uses: folded_register
SELECT fraud_type_detected, district, division, area_type, application_mode,
       count(*) AS fraud_cases, sum(amount)::BIGINT AS total_loss_rs, avg(amount) AS avg_loss_per_case_rs,
       avg(installments_received) AS avg_installments_before_detection,
       (100000 * total_loss_rs // (SELECT nullif(sum(amount), 0)::BIGINT FROM folded_register WHERE is_fraud)
           * 0.001)::DECIMAL(18, 2) AS pct_of_total_fraud_loss
FROM folded_register
WHERE is_fraud
GROUP BY 1, 2, 3, 4, 5
