-- Counts the periods that cover the end of each day, where the report keeps a running balance.
-- uses: status_history
WITH periods AS (
    SELECT application_status, make_timestamp(epoch_us(valid_from))::DATE AS first_day,
           make_timestamp(epoch_us(valid_to))::DATE AS last_day
    FROM status_history
),
feed AS (SELECT make_timestamp(epoch_us(max(changed_at)))::DATE AS final_day FROM beneficiary_updates),
days AS (
    SELECT application_status, opened + unnest(generate_series(0, final_day - opened))::INT AS status_date
    FROM (SELECT application_status, min(first_day) AS opened FROM periods GROUP BY 1), feed
)
SELECT status_date, application_status,
       count(*) FILTER (first_day = status_date) AS arrivals, count(*) FILTER (last_day = status_date) AS departures,
       count(*) FILTER (first_day <= status_date AND (last_day > status_date OR last_day IS NULL)) AS people
FROM days JOIN periods USING (application_status)
GROUP BY 1, 2
