-- uses: lenient_applicants
SELECT application_date, count(*) AS applications,
       CASE WHEN count(*) OVER week = 7 THEN avg(count(*)) OVER week END AS rolling_7d,
       CASE WHEN application_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-19' THEN 1
            WHEN application_date BETWEEN DATE '2024-08-20' AND DATE '2024-10-15' THEN 2 END AS phase
FROM lenient_applicants
WHERE application_date IS NOT NULL
GROUP BY application_date
WINDOW week AS (ORDER BY application_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
