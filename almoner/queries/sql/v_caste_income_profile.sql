-- uses: folded_register, register_bands
SELECT caste_category, marital_status, ration_card_type, area_type, division, age_group, income_band,
       count(*) AS beneficiary_count,
       count(*) FILTER (is_active) AS active_count,
       (sum(annual_family_income_rs) // count(*))::BIGINT AS avg_annual_income_rs,
       sum(amount)::BIGINT AS total_disbursed_rs,
       avg(installments_received) AS avg_installments,
       count(*) FILTER (has_grievance) AS grievances_filed
FROM folded_register JOIN register_bands USING (record_id)
GROUP BY ALL
