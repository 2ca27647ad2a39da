-- The districts whose estimate states a population.
-- uses: load_districts
SELECT lower(district) AS district, try_cast(digits AS DOUBLE) AS population
FROM (SELECT district, replace(replace(estimated_real_beneficiaries, '~', ''), ',', '') AS digits FROM load_districts)
WHERE regexp_full_match(digits, '\d*[1-9]\d*')
