-- uses: lenient_applicants
SELECT application_mode, count(*) AS rows_received,
       count(*) FILTER (age_at_application NOT BETWEEN 21 AND 65) AS bad_age,
       count(*) FILTER (annual_family_income_rs >= 250000) AS over_income_cap,
       count(*) FILTER (application_date NOT BETWEEN DATE '2024-07-01' AND DATE '2024-10-15') AS outside_window,
       count(*) FILTER (monthly_benefit_rs NOT IN (500, 1500)) AS bad_benefit,
       count(*) FILTER (application_status = 'active' AND ekyc_status <> 'completed') AS active_without_ekyc,
       count(*) FILTER (beneficiary_id || application_date || district
                        || application_status || monthly_benefit_rs IS NULL) AS critical_nulls
FROM lenient_applicants
GROUP BY application_mode
