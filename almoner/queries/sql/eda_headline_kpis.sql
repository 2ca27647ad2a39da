-- uses: exploration_run
SELECT * FROM exploration_run
