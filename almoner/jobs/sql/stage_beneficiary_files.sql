-- uses: well_formed_lines, staging_error_budget
SELECT * FROM well_formed_lines WHERE file_name IN (SELECT file_name FROM staging_error_budget WHERE accepted)
