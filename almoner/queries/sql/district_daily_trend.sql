-- uses: folded_register
SELECT *, applications - lag(applications) OVER days AS day_change,
       (100000 * day_change // lag(applications) OVER days * 0.001)::DECIMAL(18, 2) AS day_change_pct,
       applications - first_value(applications) OVER days AS change_from_first,
       CASE WHEN count(*) OVER week = 7 THEN avg(applications) OVER week END AS centred_mean,
       (sum(applications) OVER days - applications)::BIGINT AS applications_before
FROM (SELECT district, application_date, count(*) AS applications FROM folded_register GROUP BY ALL)
WINDOW days AS (PARTITION BY district ORDER BY application_date),
       week AS (PARTITION BY district ORDER BY application_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
