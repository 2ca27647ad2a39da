-- The register after a merge, without record_id, which is open for inserted rows.
-- uses: kept_applicants
WITH delivered AS (
    FROM kept_applicants AS k
    WHERE NOT EXISTS (
        FROM beneficiary_register AS r
        WHERE lower(r.application_id) = lower(k.application_id) AND lower(r.beneficiary_id) <> lower(k.beneficiary_id))
),
matched AS (
    SELECT record_id, k.*
    FROM beneficiary_register AS r JOIN delivered AS k ON lower(r.beneficiary_id) = lower(k.beneficiary_id)
)
SELECT * RENAME (record_id AS old_record_id)
FROM (
    SELECT 'kept' AS outcome, * FROM beneficiary_register ANTI JOIN matched USING (record_id)
    UNION ALL SELECT 'unchanged', * FROM (FROM matched INTERSECT FROM beneficiary_register)
    UNION ALL SELECT 'updated', * FROM (FROM matched EXCEPT FROM beneficiary_register)
    UNION ALL SELECT 'inserted', NULL, * FROM delivered
              WHERE lower(beneficiary_id) NOT IN (SELECT lower(beneficiary_id) FROM beneficiary_register)
)
