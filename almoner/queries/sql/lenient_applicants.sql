-- Every staged applicant with text in lower case and old spellings replaced. Blank and unreadable values are null.
WITH lowered AS (
    SELECT nullif(lower(trim(COLUMNS(*), ' ')), '') AS '\0' FROM raw_beneficiaries
),
parsed AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_date$|_rs$|^age_|^birth_|^installments_')),
           try_strptime(
               regexp_extract(replace(COLUMNS('.*_date'), '0000', '?'), '^(\d{4}-\d\d-\d\d|\d\d?[-/]\d\d?[-/]\d{4})$'),
               ['%Y-%m-%d', '%d-%m-%Y', '%d/%m/%Y'])::DATE AS '\0',
           try_cast(regexp_extract(COLUMNS('.*_rs$|^age_.*|^birth_.*|^installments_.*'),
                                   '^([+-]?\d+)(\.0+)?$', 1) AS INT) AS '\0'
    FROM lowered
)
SELECT * REPLACE (
    try_cast(age_at_application AS UTINYINT)::SMALLINT AS age_at_application,
    try_cast(installments_received AS UTINYINT)::SMALLINT AS installments_received,
    try_cast(monthly_benefit_rs AS SMALLINT) AS monthly_benefit_rs,
    if(ration_card_type = 'yellow – bpl/antyodaya', 'yellow (below poverty line / antyodaya)', ration_card_type)
        AS ration_card_type,
    CASE application_status WHEN 'suspended – ineligible' THEN 'suspended due to ineligibility'
                            WHEN 'suspended – pending verification' THEN 'suspended due to pending verification'
                            ELSE application_status END AS application_status)
FROM parsed
