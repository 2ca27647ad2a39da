-- uses: lenient_applicants
SELECT bank_name, count(*) AS total, count(*) FILTER (dbt_transfer_status = 'credited successfully') AS dbt_success,
       count(*) FILTER (aadhaar_bank_linked_npci = 'no') AS npci_gap,
       100 * dbt_success / total AS dbt_rate, 100 * npci_gap / total AS npci_rate,
       100 * dbt_success < 85 * total AS below_threshold
FROM lenient_applicants
WHERE application_status = 'active' AND bank_name IS NOT NULL
GROUP BY bank_name
HAVING total > 500
