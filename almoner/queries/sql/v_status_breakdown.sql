-- uses: folded_register
SELECT application_status, count(*) AS beneficiary_count,
       (100000 * count(*) // (SELECT count(*) FROM folded_register) * 0.001)::DECIMAL(5, 2) AS pct_of_total,
       sum(amount)::BIGINT AS total_disbursed_rs, avg(installments_received) AS avg_installments
FROM folded_register
GROUP BY application_status
