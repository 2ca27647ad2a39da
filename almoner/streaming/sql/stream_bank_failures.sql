SELECT make_timestamp(epoch_us(changed_at))::DATE AS transfer_date, lower(bank_name) AS bank_name,
       count(DISTINCT update_id) FILTER (lower(dbt_transfer_status) = 'credited successfully') AS credited,
       count(DISTINCT update_id) FILTER (lower(dbt_transfer_status) ^@ 'failed') AS failed,
       (100000 * credited // (credited + failed) * 0.001)::DECIMAL(5, 2) AS success_rate_pct,
       100 * credited < 85 * (credited + failed) AS alert
FROM beneficiary_updates
GROUP BY 1, 2
HAVING credited + failed > 0
