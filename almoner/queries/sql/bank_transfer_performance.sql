-- uses: folded_register
SELECT bank_name, count(*) AS total_beneficiaries, count(*) FILTER (is_credited) AS dbt_success,
       count(*) FILTER (has_failed) AS dbt_failed, count(*) FILTER (aadhaar_bank_linked_npci = 'no') AS npci_not_seeded,
       (100000 * dbt_success // count(*) * 0.001)::DECIMAL(5, 2) AS dbt_success_rate_pct,
       (100000 * npci_not_seeded // count(*) * 0.001)::DECIMAL(5, 2) AS npci_gap_pct,
       sum(monthly_benefit_rs * has_failed::INT)::BIGINT AS monthly_benefit_at_risk_rs,
       (rank() OVER (ORDER BY dbt_success / count(*)))::INT AS failure_rank
FROM folded_register
WHERE is_active
GROUP BY bank_name
