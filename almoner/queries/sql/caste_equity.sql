-- uses: folded_register
SELECT caste_category, count(*) AS total_beneficiaries,
       count(*) FILTER (is_active) AS active_count,
       (100000 * active_count // count(*) * 0.001)::DECIMAL(5, 2) AS active_rate_pct,
       count(*) FILTER (is_suspended) AS suspended_count,
       (100000 * suspended_count // count(*) * 0.001)::DECIMAL(5, 2) AS suspension_rate_pct,
       avg(annual_family_income_rs) AS avg_annual_income_rs, avg(installments_received) AS avg_installments,
       avg(amount) AS avg_total_received_rs,
       count(*) FILTER (has_grievance) AS grievances_filed,
       (100000 * grievances_filed // count(*) * 0.001)::DECIMAL(5, 2) AS grievance_rate_pct,
       (rank() OVER (ORDER BY active_count / count(*) DESC))::INT AS equity_rank
FROM folded_register
GROUP BY caste_category
