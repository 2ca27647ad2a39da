-- uses: lenient_applicants
WITH cases AS (
    SELECT application_mode, fraud_type_detected, 1 AS one
    FROM lenient_applicants
    WHERE fraud_type_detected <> 'none' AND application_mode IS NOT NULL
),
cells AS (
    SELECT DISTINCT application_mode,
           unnest((SELECT list(DISTINCT fraud_type_detected) FROM cases)) AS fraud_type_detected
    FROM cases
)
SELECT application_mode, fraud_type_detected, count(one) AS fraud_cases
FROM cells LEFT JOIN cases USING (application_mode, fraud_type_detected)
GROUP BY ALL
