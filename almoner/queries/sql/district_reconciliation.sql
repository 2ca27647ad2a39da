-- uses: folded_register, load_districts
WITH counted AS (
    SELECT district, [
        count(*), count(*) FILTER (is_active), count(*) FILTER (fraud_type_detected = 'male registrant'),
        count(*) FILTER (fraud_type_detected = 'govt employee in family'),
        count(*) FILTER (also_on_namo_shetkari_scheme = 'yes'), sum(amount)::BIGINT] AS figures
    FROM folded_register
    GROUP BY district
)
SELECT *, counted - claimed AS difference
FROM (
    SELECT d.district,
           unnest(['total_applications', 'active', 'male_fraud_cases', 'govt_emp_cases', 'dual_scheme',
                   'total_disbursed_rs']) AS measure,
           unnest([synthetic_total_applications, synthetic_active, synthetic_male_fraud_cases, synthetic_govt_emp_cases,
                   synthetic_dual_scheme, synthetic_total_disbursed_rs]) AS claimed,
           unnest(coalesce(figures, [0, 0, 0, 0, 0, 0])) AS counted
    FROM load_districts AS d LEFT JOIN counted AS c ON c.district = lower(d.district)
)
