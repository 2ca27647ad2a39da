-- uses: lenient_applicants
WITH cards AS (
    SELECT unnest([1, 2, 3]) AS card_no,
           unnest(['yellow (below poverty line / antyodaya)', 'orange (priority household)',
                                                 'white (above poverty line)']) AS ration_card_type
),
bars AS (
    SELECT *, unnest([1, 2, 3, 4]) AS status_no, unnest(['active', 'suspended due to ineligibility',
           'suspended due to pending verification', 'pending approval']) AS application_status
    FROM cards
)
SELECT bars.*,
       CASE WHEN count(a.application_status) > 0 THEN count(*) FILTER (a.application_status = bars.application_status)
       END AS applicants,
       (sum(applicants) OVER (PARTITION BY card_no ORDER BY status_no) - applicants)::BIGINT AS stack_offset
FROM bars LEFT JOIN lenient_applicants AS a USING (ration_card_type)
GROUP BY 1, 2, 3, 4
