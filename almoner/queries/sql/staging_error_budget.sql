-- uses: split_lines
SELECT file_name,
       count(fields) AS data_lines,
       count(*) FILTER (len(fields) <> 37) AS malformed_lines,
       min(line_no) FILTER (len(fields) <> 37) AS first_malformed_line,
       malformed_lines <= 100 AS accepted,
       if(accepted, data_lines - malformed_lines, 0) AS rows_staged
FROM (SELECT DISTINCT file_name FROM beneficiary_file_lines)
LEFT JOIN (FROM split_lines WHERE line_no <> 1) USING (file_name)
GROUP BY file_name
