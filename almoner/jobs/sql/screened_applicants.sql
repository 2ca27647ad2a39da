-- The staged applicants of known districts as the fact table would hold them, and whether each is kept.
-- uses: typed_applicants, load_districts
SELECT a.* EXCLUDE (row_key, is_valid, breaks_rule) REPLACE (
           d.district AS district,
           coalesce(fraud_type_detected, 'None') AS fraud_type_detected,
           coalesce(grievance_filed, 'No') AS grievance_filed,
           nullif(first_payment_date, DATE '1900-01-01') AS first_payment_date),
       is_valid AND NOT breaks_rule
       AND count(*) OVER (PARTITION BY lower(beneficiary_id)) = 1
       AND count(*) OVER (PARTITION BY lower(application_id)) = 1 AS is_kept
FROM typed_applicants AS a JOIN load_districts AS d ON lower(a.district) = lower(d.district)
