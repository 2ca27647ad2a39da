-- uses: v_district_kpis
SELECT district, division, active_beneficiaries, active_rate_pct,
       (total_disbursed_rs * 0.0000001)::DECIMAL(14, 2) AS disbursed_cr_rs, suspension_rate_pct, total_fraud_cases
FROM v_district_kpis
ORDER BY total_disbursed_rs DESC, district, division
LIMIT 5
