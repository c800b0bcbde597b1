-- uses: lines, delivery, star, verdicts, etl
SELECT table_name, row_count AS first_rows, 2 * row_count AS second_rows, distinct_rows,
       if(table_name IN ('staging_events', 'songplays'), 2 * row_count, NULL) AS distinct_ids
FROM etl_steps
