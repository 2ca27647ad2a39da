SELECT record_id, beneficiary_id, total_amount_received_rs, first_payment_date,
       row_number() OVER by_payout AS place,
       rank() OVER (ORDER BY total_amount_received_rs DESC) AS payout_rank,
       (sum(total_amount_received_rs) OVER by_payout)::BIGINT AS running_total_rs
FROM beneficiary_register
WINDOW by_payout AS (ORDER BY total_amount_received_rs DESC, first_payment_date NULLS FIRST, record_id)
