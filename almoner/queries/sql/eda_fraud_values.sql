-- uses: value_frequencies
SELECT label AS fraud_type_detected, row_count, share_pct, frequency_rank
FROM value_frequencies
WHERE column_name = 'fraud_type_detected'
