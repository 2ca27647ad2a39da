SELECT record_id,
       row_number() OVER (ORDER BY lower(district), application_date DESC, first_payment_date NULLS FIRST, record_id)
           AS place,
       beneficiary_id, district, application_date, first_payment_date, application_status
FROM beneficiary_register
QUALIFY place BETWEEN 201 AND 300
