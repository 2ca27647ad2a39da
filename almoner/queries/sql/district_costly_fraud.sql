-- uses: load_districts
SELECT d.district, d.division, record_id, beneficiary_id, total_amount_received_rs
FROM load_districts AS d
LEFT JOIN beneficiary_register AS r
    ON lower(r.district) = lower(d.district) AND lower(fraud_type_detected) <> 'none'
   AND total_amount_received_rs::BIGINT * synthetic_total_applications > synthetic_total_disbursed_rs
