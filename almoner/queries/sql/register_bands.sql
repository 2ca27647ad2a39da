-- Each record's age group and income band.
SELECT record_id,
       CASE WHEN age_at_application BETWEEN 21 AND 60
            THEN ['21–30', '31–40', '41–50', '51–60'][(age_at_application - 11) // 10]
            ELSE '61–65' END AS age_group,
       ['Below ₹50K', '₹50K–1L', '₹1L–1.5L', '₹1.5L–2L', '₹2L–2.5L']
           [1 + least(greatest(annual_family_income_rs, 0) // 50000, 4)] AS income_band
FROM beneficiary_register
