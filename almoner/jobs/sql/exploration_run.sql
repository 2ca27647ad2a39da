-- uses: lenient_applicants
SELECT count(*) AS records,
       100 * count(*) FILTER (application_status = 'active') / nullif(records, 0) AS active_rate,
       100 * count(*) FILTER (application_status IN ('suspended due to ineligibility',
           'suspended due to pending verification')) / nullif(records, 0) AS suspension_rate,
       100 * count(*) FILTER (ekyc_status = 'completed') / nullif(records, 0) AS ekyc_rate,
       100 * count(*) FILTER (dbt_transfer_status = 'credited successfully') / nullif(records, 0) AS dbt_rate,
       count(*) FILTER (grievance_filed = 'yes') AS grievances_filed,
       sum(total_amount_received_rs) / 10000000 AS total_disbursed_cr,
       min(application_date) AS min_date, max(application_date) AS max_date,
       min(age_at_application) AS min_age, max(age_at_application) AS max_age,
       min(annual_family_income_rs) AS min_income, max(annual_family_income_rs) AS max_income
FROM lenient_applicants
