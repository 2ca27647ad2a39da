-- uses: folded_register as audited, graded_checks
SELECT * FROM graded_checks
