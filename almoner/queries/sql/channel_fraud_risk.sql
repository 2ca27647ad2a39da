-- uses: folded_register
SELECT application_mode, count(*) AS total_applications, count(*) FILTER (is_fraud) AS fraud_cases,
       count(*) FILTER (is_suspended) AS suspended_cases,
       (1000000 * fraud_cases // count(*) * 0.0001)::DECIMAL(6, 3) AS fraud_rate_pct,
       (100000 * suspended_cases // count(*) * 0.001)::DECIMAL(5, 2) AS suspension_rate_pct,
       (rank() OVER (ORDER BY fraud_cases / count(*) DESC))::INT AS fraud_risk_rank,
       sum(amount)::BIGINT AS total_disbursed_rs,
       (1000000 * sum(amount * is_fraud::INT)::BIGINT // nullif(total_disbursed_rs, 0) * 0.0001)::DECIMAL(18, 3)
           AS fraud_loss_as_pct_of_disbursed
FROM folded_register
GROUP BY application_mode
