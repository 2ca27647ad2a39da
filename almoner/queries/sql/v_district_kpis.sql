-- uses: folded_register, load_districts
SELECT r.district, r.division, approx_urban_pct, fraud_risk_score, estimated_real_beneficiaries,
       count(*) AS total_applications,
       count(*) FILTER (is_active) AS active_beneficiaries,
       count(*) FILTER (application_status IN ('suspended due to ineligibility', 'suspended – ineligible'))
           AS suspended_ineligible,
       count(*) FILTER (application_status IN ('suspended due to pending verification',
                                               'suspended – pending verification')) AS suspended_pending,
       count(*) FILTER (application_status = 'pending approval') AS pending_approval,
       (10000 * active_beneficiaries // count(*) * 0.01)::DECIMAL(5, 1) AS active_rate_pct,
       (10000 * count(*) FILTER (in_any_suspension) // count(*) * 0.01)::DECIMAL(5, 1) AS suspension_rate_pct,
       count(*) FILTER (is_fraud) AS total_fraud_cases,
       count(*) FILTER (fraud_type_detected = 'male registrant') AS male_fraud_cases,
       count(*) FILTER (fraud_type_detected = 'govt employee in family') AS govt_emp_fraud_cases,
       sum(amount)::BIGINT AS total_disbursed_rs,
       total_disbursed_rs // count(*) AS avg_disbursed_per_beneficiary_rs,
       avg(installments_received) AS avg_installments_received,
       count(*) FILTER (is_verified) AS ekyc_completed,
       (10000 * ekyc_completed // count(*) * 0.01)::DECIMAL(5, 1) AS ekyc_completion_rate_pct,
       count(*) FILTER (is_credited) AS dbt_success_count,
       (10000 * dbt_success_count // count(*) * 0.01)::DECIMAL(5, 1) AS dbt_success_rate_pct,
       count(*) FILTER (has_grievance) AS grievances_filed,
       (10000 * grievances_filed // count(*) * 0.01)::DECIMAL(5, 1) AS grievance_rate_pct,
       count(*) FILTER (also_on_namo_shetkari_scheme = 'yes') AS dual_scheme_count
FROM folded_register AS r JOIN load_districts AS d ON r.district = lower(d.district)
GROUP BY 1, 2, 3, 4, 5
