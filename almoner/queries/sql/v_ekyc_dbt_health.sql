-- uses: folded_register
SELECT district, division, area_type, bank_name, ekyc_status, aadhaar_bank_linked_npci, dbt_transfer_status,
       count(*) AS beneficiary_count,
       count(*) FILTER (is_verified) AS ekyc_ok,
       count(*) FILTER (NOT is_verified) AS ekyc_fail_or_pending,
       count(*) FILTER (aadhaar_bank_linked_npci = 'yes') AS npci_linked,
       count(*) FILTER (is_credited) AS dbt_success,
       count(*) FILTER (has_failed) AS dbt_failed,
       (100 * count(*) FILTER (is_credited) // count(*))::DECIMAL(5, 1) AS dbt_success_rate_pct
FROM folded_register
GROUP BY ALL
