-- uses: load_budgets
WITH listed AS (
    SELECT monthly_benefit_rs,
           CASE lower(application_status)
               WHEN 'active' THEN 1
               WHEN 'suspended due to pending verification' THEN 2
               WHEN 'suspended – pending verification' THEN 2
               WHEN 'pending approval' THEN 3
           END AS first_roll
    FROM beneficiary_register
),
costs AS (
    SELECT roll, standard_benefit_rs, count(first_roll) AS records,
           coalesce(sum(if(monthly_benefit_rs = 1500, standard_benefit_rs, monthly_benefit_rs)), 0) AS monthly_rs
    FROM (VALUES (1, 'active'), (2, 'with_unverified'), (3, 'with_all_waiting')) AS rolls(roll_no, roll)
    CROSS JOIN (VALUES (1500), (2100)) AS benefits(standard_benefit_rs)
    LEFT JOIN listed ON first_roll <= roll_no
    GROUP BY 1, 2
)
SELECT fiscal_year, roll, standard_benefit_rs, records,
       ((monthly_rs * months_operational)::DECIMAL(24, 0) * 0.00000506)::DECIMAL(18, 2) AS cost_cr_rs,
       (budget_allocated_cr_rs - cost_cr_rs)::DECIMAL(19, 2) AS headroom_cr_rs,
       round(budget_allocated_cr_rs * 1e8 / nullif(monthly_rs * 506, 0), 2)::DECIMAL(20, 2) AS months_funded
FROM load_budgets, costs
