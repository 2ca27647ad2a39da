-- uses: folded_register
SELECT division, count(*) AS total_applications, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_suspended) AS total_suspended,
       (100000 * total_suspended // count(*) * 0.001)::DECIMAL(5, 2) AS suspension_rate_pct,
       (rank() OVER (ORDER BY total_suspended / count(*) DESC))::INT AS suspension_rank
FROM folded_register
GROUP BY division
