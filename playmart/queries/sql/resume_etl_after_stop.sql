-- uses: lines, delivery, star, verdicts, etl
SELECT table_name, if(status = 'loaded', if(step <= 3, 1, 2), NULL) AS loaded_in_run, row_count FROM etl_steps
