SELECT column_name, lower(nullif(trim(stored, ' '), '')) AS label, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM raw_beneficiaries) AS share_pct,
       (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS frequency_rank
FROM raw_beneficiaries UNPIVOT INCLUDE NULLS (stored FOR column_name IN (
    application_mode, district, division, area_type, declared_gender, marital_status, caste_category, ration_card_type,
    bank_name, ekyc_status, application_status, fraud_type_detected, dbt_transfer_status, grievance_filed))
GROUP BY column_name, label
