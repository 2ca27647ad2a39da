-- uses: folded_register
SELECT record_id, beneficiary_id, district, application_status,
       (row_number() OVER (stratum ORDER BY sha256('audit-1:' || beneficiary_id), record_id))::INT AS draw_no,
       count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 20) AS sample_weight
FROM folded_register
WINDOW stratum AS (PARTITION BY district, application_status)
QUALIFY draw_no <= 20
