-- Values are doubled so that the half-unit margins of a constant column stay whole numbers.
-- uses: lenient_applicants
WITH ages AS (
    SELECT 2 * age_at_application::BIGINT AS x, (min(x) OVER () = max(x) OVER ())::INT AS margin,
           min(x) OVER () - margin AS lo, max(x) OVER () + margin AS hi, avg(x) OVER () / 2 AS mean_age
    FROM lenient_applicants
    WHERE age_at_application IS NOT NULL
),
bins AS (SELECT unnest(range(22))::INT AS bin_no, * FROM (SELECT DISTINCT lo, hi, mean_age FROM ages))
SELECT bin_no, (lo + bin_no * (hi - lo) / 22) / 2 AS bin_start, (lo + (bin_no + 1) * (hi - lo) / 22) / 2 AS bin_end,
       (SELECT count(*) FROM ages AS a WHERE least((x - a.lo) * 22 // (a.hi - a.lo), 21) = bin_no) AS applicants,
       mean_age
FROM bins
