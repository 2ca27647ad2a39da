-- uses: lenient_applicants
SELECT caste_category, count(*) AS total, count(*) FILTER (application_status = 'active') AS active,
       100 * active / total AS active_rate, 100 * active < 74 * total AS below_threshold,
       avg(annual_family_income_rs) AS avg_income
FROM lenient_applicants
WHERE caste_category IS NOT NULL
GROUP BY caste_category
