-- uses: status_history
SELECT previous_status, application_status, count(*) AS transitions, count(*) - count(valid_to) AS still_current,
       avg(epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS mean_days_until_next_change
FROM status_history
WHERE period_no > 1
GROUP BY 1, 2
