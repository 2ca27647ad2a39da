-- uses: folded_register
SELECT district, application_mode, count(days) AS paid, count(*) - paid AS never_paid, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, max(days)::INT AS max_days
FROM (SELECT *, first_payment_date - application_date AS days FROM folded_register)
GROUP BY 1, 2
