WITH instants AS (
    SELECT lower(beneficiary_id) AS beneficiary_id, changed_at, arg_max(lower(application_status), update_id) AS status
    FROM beneficiary_updates
    WHERE beneficiary_id IS NOT NULL AND application_status IS NOT NULL
    GROUP BY 1, 2
),
starts AS (
    FROM instants QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY beneficiary_id ORDER BY changed_at)
)
SELECT beneficiary_id, row_number() OVER person AS period_no, status AS application_status,
       lag(status) OVER person AS previous_status, changed_at AS valid_from, lead(changed_at) OVER person AS valid_to
FROM starts
WINDOW person AS (PARTITION BY beneficiary_id ORDER BY changed_at)
