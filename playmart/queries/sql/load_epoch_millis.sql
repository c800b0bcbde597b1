-- uses: lines, line_times
WITH faults AS (
    SELECT file_path, line_no, bool_or(object IS NULL) AS malformed,
           arg_min(column_name, list_position(['userid', 'ts', 'registration'], column_name))
               FILTER (bare <> '' AND if(column_name = 'userid', value IS NULL, moment IS NULL)) AS bad_column
    FROM time_cells GROUP BY file_path, line_no
)
SELECT file_path, line_no, ts, registration,
       CASE WHEN malformed THEN 'malformed' WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason,
       bad_column AS column_name
FROM line_times JOIN faults USING (file_path, line_no)
