-- uses: folded_register
SELECT division, area_type, count(*) AS total_beneficiaries,
       count(*) FILTER (is_verified) AS ekyc_completed,
       count(*) FILTER (ekyc_status = 'failed / expired') AS ekyc_failed,
       count(*) FILTER (ekyc_status = 'pending') AS ekyc_pending,
       count(*) FILTER (ekyc_status = 'not started') AS ekyc_not_started,
       (100000 * ekyc_completed // count(*) * 0.001)::DECIMAL(5, 2) AS ekyc_completion_rate_pct,
       (100000 * (ekyc_failed + ekyc_pending + ekyc_not_started) // count(*) * 0.001)::DECIMAL(5, 2) AS ekyc_gap_pct,
       count(*) FILTER (is_suspended AND NOT is_verified) AS suspended_due_to_ekyc
FROM folded_register
GROUP BY ROLLUP (division, area_type)
HAVING count(*) > 0
