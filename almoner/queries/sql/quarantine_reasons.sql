-- uses: staged_values, load_districts
WITH cells AS (
    SELECT *, if(bool_or(column_name = 'district' AND lower(value) IN (SELECT lower(district) FROM load_districts))
                 OVER (PARTITION BY row_no), 'rejected', 'dropped') AS outcome
    FROM staged_values
    WHERE table_name = 'raw_beneficiaries'
),
records AS (
    SELECT outcome, copies, map_from_entries(list((column_name, lower(value)))) AS v FROM cells GROUP BY row_no, 1, 2
),
reasons(outcome, copies, reason) AS (
    SELECT outcome, copies, coalesce(problem, if(breaks_check, 'check', NULL)) || ':' || column_name FROM cells
    UNION ALL
    SELECT outcome, copies, 'repeated:' || column_name
    FROM cells
    WHERE column_name IN ('beneficiary_id', 'application_id') AND value IS NOT NULL AND outcome = 'rejected'
    QUALIFY sum(copies) OVER (PARTITION BY column_name, lower(value)) > 1
    UNION ALL
    SELECT outcome, copies, unnest([
        if(outcome = 'dropped', 'no_parent:district', NULL),
        if(v['fraud_type_detected'] = 'male registrant' AND v['declared_gender'] = 'female',
           'rule:male_fraud_consistency', NULL),
        if(v['application_status'] = 'active' AND v['ekyc_status'] <> 'completed', 'rule:active_ekyc', NULL),
        if(v['application_status'] = 'pending approval' AND v['installments_received'] <> '0',
           'rule:pending_no_payment', NULL)])
    FROM records
)
SELECT outcome, reason, sum(copies)::BIGINT AS row_count FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2
