-- uses: suspension_reasons, division_suspension_rank, channel_fraud_risk, caste_equity, bank_transfer_performance
WITH candidates(finding, direction, group_label, cases, base) AS (
    SELECT 'top_suspension_reason', 1, suspension_reason, affected_beneficiaries,
           (sum(affected_beneficiaries) OVER ())::BIGINT
    FROM suspension_reasons
    UNION ALL SELECT 'most_suspending_division', 1, division, total_suspended, total_applications
              FROM division_suspension_rank
    UNION ALL SELECT 'riskiest_channel', 1, application_mode, fraud_cases, total_applications FROM channel_fraud_risk
    UNION ALL SELECT 'safest_channel', -1, application_mode, fraud_cases, total_applications FROM channel_fraud_risk
    UNION ALL SELECT 'least_active_caste', -1, caste_category, active_count, total_beneficiaries FROM caste_equity
    UNION ALL SELECT 'worst_bank', -1, bank_name, dbt_success, total_beneficiaries FROM bank_transfer_performance
),
intervals AS (
    SELECT *, cases / base AS p, 1.96::DOUBLE AS z, z * sqrt(p * (1 - p) / base + z * z / (4 * base * base)) AS reach,
           if(cases = 0, 0, 100 * (p + z * z / (2 * base) - reach) / (1 + z * z / base)) AS low_pct,
           100 * (p + z * z / (2 * base) + reach) / (1 + z * z / base) AS high_pct
    FROM candidates
    WHERE group_label IS NOT NULL
)
SELECT finding, group_label, cases, base, 100 * p AS rate_pct, (cases * 50.6)::DECIMAL(22, 1) AS real_cases,
       low_pct, high_pct,
       (SELECT count(*) FROM intervals AS o
        WHERE o.finding = i.finding AND o.group_label <> i.group_label
          AND o.low_pct <= i.high_pct AND i.low_pct <= o.high_pct) AS rivals
FROM intervals AS i
QUALIFY rank() OVER (PARTITION BY finding ORDER BY direction * p DESC) = 1
