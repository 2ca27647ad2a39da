-- uses: folded_register
SELECT district, taluka_ward_anganwadi, count(*) AS applicants, count(*) FILTER (in_any_suspension) AS suspended,
       (100000 * suspended // applicants * 0.001)::DECIMAL(5, 2) AS suspension_rate_pct,
       (rank() OVER (PARTITION BY district ORDER BY suspended / applicants DESC))::INT AS ward_rank
FROM folded_register
GROUP BY 1, 2
HAVING applicants >= 10
QUALIFY ward_rank <= 3
