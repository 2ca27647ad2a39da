-- uses: folded_register
SELECT record_id, district, area_type, annual_family_income_rs,
       quantile_cont(annual_family_income_rs, 0.25) OVER peers AS q1,
       quantile_cont(annual_family_income_rs, 0.75) OVER peers AS q3,
       if(annual_family_income_rs < q1, 'low', 'high') AS side
FROM folded_register
WINDOW peers AS (PARTITION BY district, area_type)
QUALIFY annual_family_income_rs NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
