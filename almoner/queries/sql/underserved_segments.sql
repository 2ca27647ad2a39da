-- uses: folded_register
SELECT marital_status, ration_card_type, count(*) AS total_beneficiaries,
       count(*) FILTER (is_active) AS active_count,
       (100000 * active_count // count(*) * 0.001)::DECIMAL(5, 2) AS active_rate_pct,
       avg(annual_family_income_rs) AS avg_income_rs, avg(installments_received) AS avg_installments,
       count(*) FILTER (has_grievance) AS grievances_filed,
       (100000 * grievances_filed // count(*) * 0.001)::DECIMAL(5, 2) AS grievance_rate_pct,
       CASE WHEN active_rate_pct < 70
                 AND ration_card_type IN ('yellow (below poverty line / antyodaya)', 'yellow – bpl/antyodaya')
                 THEN 'CRITICAL — Poorest Women Underserved'
            WHEN active_rate_pct < 72 THEN 'AT RISK — Below Average Active Rate'
            ELSE 'Adequately Served' END AS service_status_flag
FROM folded_register
GROUP BY 1, 2
