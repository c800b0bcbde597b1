time_cells AS (
    SELECT *, try_cast(number AS DECIMAL(18, 0))::BIGINT AS millis,
           epoch_ms(if(millis BETWEEN -62135596800000 AND 253402300799999, millis, NULL)) AS moment
    FROM cells WHERE dataset = 'log' AND NOT salvaged
),
line_times AS (
    SELECT file_path, line_no, (max(value) FILTER (column_name = 'userid'))::BIGINT AS userid,
           max(value) FILTER (column_name = 'page') AS page, max(moment) FILTER (column_name = 'ts') AS ts,
           max(moment) FILTER (column_name = 'registration') AS registration,
           bool_or(column_name = 'userid' AND fault IS NOT NULL
                   OR column_name IN ('ts', 'registration') AND moment IS NULL AND bare <> '') AS bad
    FROM time_cells GROUP BY file_path, line_no
)
