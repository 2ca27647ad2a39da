-- Every line that is not empty, with its CSV fields as a list.
SELECT line_id, file_name, line_no,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda field: nullif(
               if(field ^@ '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
       ) AS fields
FROM beneficiary_file_lines
WHERE line_text <> ''
