-- uses: folded_register, district_populations
SELECT application_status, suspension_rejection_reason, count(*) AS records,
       (count(*) * 50.6)::DECIMAL(22, 1) AS flat_estimate, fsum(weight) AS district_weighted_estimate
FROM (
    SELECT *, coalesce(population, 0) / count(*) OVER (PARTITION BY district) AS weight
    FROM folded_register LEFT JOIN district_populations USING (district)
)
GROUP BY 1, 2
