-- uses: lenient_applicants
WITH names(no, name) AS (
    VALUES (1, 'age_at_application'), (2, 'annual_family_income_rs'), (3, 'monthly_benefit_rs'),
           (4, 'installments_received'), (5, 'total_amount_received_rs')
),
points AS (
    SELECT [age_at_application, annual_family_income_rs, monthly_benefit_rs, installments_received,
            total_amount_received_rs] AS p
    FROM lenient_applicants
)
SELECT a.name AS column_a, b.name AS column_b, count(p) AS pair_rows,
       CASE WHEN count(DISTINCT p[a.no]) > 1 AND count(DISTINCT p[b.no]) > 1
            THEN corr(p[a.no], p[b.no]) END AS correlation
FROM names AS a
JOIN names AS b ON a.no > b.no
LEFT JOIN points ON p[a.no] IS NOT NULL AND p[b.no] IS NOT NULL
GROUP BY 1, 2
