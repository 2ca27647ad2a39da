-- uses: load_districts
SELECT record_id, beneficiary_id, r.district, d.division, approx_urban_pct, fraud_risk_score,
       estimated_real_beneficiaries, application_status, total_amount_received_rs
FROM beneficiary_register AS r JOIN load_districts AS d ON lower(r.district) = lower(d.district)
WHERE lower(fraud_type_detected) <> 'none'
ORDER BY total_amount_received_rs DESC, beneficiary_id, record_id
LIMIT 10
