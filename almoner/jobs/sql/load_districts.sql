-- uses: screened_districts
SELECT row_number() OVER (ORDER BY v['district']) AS district_id,
       v['district'] AS district,
       v['division'] AS division,
       v['approx_urban_pct']::SMALLINT AS approx_urban_pct,
       v['fraud_risk_score']::DECIMAL(3, 1) AS fraud_risk_score,
       v['synthetic_total_applications']::INT AS synthetic_total_applications,
       v['synthetic_active']::INT AS synthetic_active,
       v['synthetic_suspended_ineligible']::INT AS synthetic_suspended_ineligible,
       v['synthetic_suspended_pending']::INT AS synthetic_suspended_pending,
       v['synthetic_pending_approval']::INT AS synthetic_pending_approval,
       v['synthetic_male_fraud_cases']::SMALLINT AS synthetic_male_fraud_cases,
       v['synthetic_govt_emp_cases']::SMALLINT AS synthetic_govt_emp_cases,
       v['synthetic_dual_scheme']::INT AS synthetic_dual_scheme,
       v['synthetic_total_disbursed_rs']::BIGINT AS synthetic_total_disbursed_rs,
       v['estimated_real_beneficiaries'] AS estimated_real_beneficiaries
FROM screened_districts
WHERE is_kept
