-- uses: v_district_kpis
SELECT district, division, approx_urban_pct AS urban_pct, total_applications, active_beneficiaries, active_rate_pct,
       suspension_rate_pct, ekyc_completion_rate_pct, dbt_success_rate_pct, total_fraud_cases,
       estimated_real_beneficiaries,
       (100000 * (total_applications - active_beneficiaries) // total_applications * 0.001)::DECIMAL(5, 2)
           AS non_active_rate_pct
FROM v_district_kpis
ORDER BY active_rate_pct, district, division
LIMIT 10
