-- The twelve checks of the table that stands in as audited, whose text is in lower case.
WITH measured AS (
    SELECT unnest(range(1, 13))::INT AS check_id, unnest([
        count(*),
        (SELECT count(*) FROM (SELECT 1 FROM audited GROUP BY beneficiary_id HAVING count(beneficiary_id) > 1)),
        count(*) FILTER (age_at_application NOT BETWEEN 21 AND 65),
        count(*) FILTER (annual_family_income_rs >= 250000),
        count(*) FILTER (application_date NOT BETWEEN DATE '2024-07-01' AND DATE '2024-10-15'),
        count(*) FILTER (monthly_benefit_rs NOT IN (500, 1500)),
        count(*) FILTER (application_status = 'active' AND ekyc_status <> 'completed'),
        count(*) FILTER (application_status = 'pending approval' AND installments_received > 0),
        count(*) FILTER (fraud_type_detected = 'male registrant' AND declared_gender <> 'male'),
        count(DISTINCT district),
        count(*) FILTER (beneficiary_id || application_date || district
                         || application_status || monthly_benefit_rs IS NULL),
        coalesce(sum(total_amount_received_rs), 0)::BIGINT
    ]) AS actual_value
    FROM audited
)
SELECT check_id,
       ['Complete delivery', 'One row per person', 'Eligible age', 'Income under the cap', 'Applied in time',
        'Known benefit', 'Active and verified', 'Unpaid until approved', 'Fraud flag fits gender',
        'Every district present', 'Critical values present', 'Plausible payout'][check_id] AS check_name,
       actual_value,
       CASE WHEN CASE check_id WHEN 1 THEN actual_value = 500000
                               WHEN 10 THEN actual_value = 36
                               WHEN 12 THEN actual_value BETWEEN 5000000000 AND 20000000000
                               ELSE actual_value = 0 END THEN 'PASS'
            WHEN check_id IN (7, 12) OR (check_id = 4 AND actual_value < 50) THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM measured
