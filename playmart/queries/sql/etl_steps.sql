-- uses: lines, delivery, star, verdicts, etl
SELECT table_name, step, status, row_count FROM etl_steps
