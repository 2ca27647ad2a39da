-- Values are doubled so that the half-unit margins of a constant column stay whole numbers.
-- uses: lenient_applicants
WITH incomes AS (
    SELECT area_type, 2 * annual_family_income_rs::BIGINT AS x
    FROM lenient_applicants
    WHERE area_type IN ('rural', 'urban') AND x IS NOT NULL
),
areas AS (
    SELECT area_type, (min(x) = max(x))::INT AS margin, min(x) - margin AS lo, max(x) + margin AS hi,
           count(*) AS group_size
    FROM incomes
    GROUP BY area_type
)
SELECT area_type, bin_no, (lo + bin_no * (hi - lo) / 30) / 2 AS bin_start,
       (lo + (bin_no + 1) * (hi - lo) / 30) / 2 AS bin_end,
       count(*) FILTER (least((x - lo) * 30 // (hi - lo), 29) = bin_no) AS applicants, group_size
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM areas) JOIN incomes USING (area_type)
GROUP BY ALL
