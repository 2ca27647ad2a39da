-- uses: folded_register
SELECT suspension_rejection_reason AS suspension_reason, count(*) AS affected_beneficiaries,
       (100000 * count(*) // (SELECT count(*) FROM folded_register WHERE is_suspended) * 0.001)::DECIMAL(5, 2)
           AS pct_of_all_suspended,
       sum(amount)::BIGINT AS total_rs_already_paid,
       avg(installments_received) AS avg_installments_before_caught,
       avg(amount) AS avg_rs_per_person_paid
FROM folded_register
WHERE is_suspended
GROUP BY suspension_reason
