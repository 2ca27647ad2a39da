-- uses: lenient_applicants
WITH ages AS (
    SELECT application_status, age_at_application::DOUBLE AS age,
           quantile_cont(age, 0.25) OVER status AS q1, quantile_cont(age, 0.5) OVER status AS median,
           quantile_cont(age, 0.75) OVER status AS q3,
           age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM (SELECT unnest(['active', 'pending approval', 'suspended due to ineligibility',
                         'suspended due to pending verification']) AS application_status)
    LEFT JOIN lenient_applicants USING (application_status)
    WINDOW status AS (PARTITION BY application_status)
)
SELECT application_status, count(age) AS ages, q1, median, q3,
       least(q1, min(age) FILTER (is_inside)) AS whisker_low, greatest(q3, max(age) FILTER (is_inside)) AS whisker_high,
       count(*) FILTER (NOT is_inside) AS outliers
FROM ages
GROUP BY application_status, q1, median, q3
