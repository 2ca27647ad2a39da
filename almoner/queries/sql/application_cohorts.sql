-- uses: folded_register
SELECT strftime(application_date, '%B %Y') AS application_month, month(application_date)::INT AS month_num,
       count(*) AS total_applicants, count(*) FILTER (is_active) AS active_count,
       (100000 * active_count // count(*) * 0.001)::DECIMAL(5, 2) AS active_rate_pct,
       avg(installments_received) AS avg_installments_received, avg(amount) AS avg_total_received_rs,
       sum(amount)::BIGINT AS total_disbursed_rs,
       avg_installments_received - arg_min(avg_installments_received, min(application_date)) OVER ()
           AS installments_behind_july_cohort
FROM folded_register
GROUP BY 1, 2
