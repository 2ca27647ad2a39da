-- uses: lenient_applicants
SELECT application_mode, count(*) AS total, count(*) FILTER (fraud_type_detected <> 'none') AS fraud_cases,
       count(*) FILTER (application_status IN ('suspended due to ineligibility',
                                               'suspended due to pending verification')) AS suspended,
       100 * fraud_cases / total AS fraud_rate, 100 * suspended / total AS suspension_rate
FROM lenient_applicants
WHERE application_mode IS NOT NULL
GROUP BY application_mode
