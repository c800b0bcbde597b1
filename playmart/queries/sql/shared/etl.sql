all_loads (table_name, step, sound, rejected, different) AS (
    SELECT 'staging_events', 1, count(*), (SELECT count(reason) FROM log_records WHERE NOT salvaged), count(DISTINCT e)
    FROM staged_events AS e
    UNION ALL
    SELECT 'staging_songs', 2, count(*), (SELECT count(reason) FROM song_records WHERE NOT salvaged), count(DISTINCT s)
    FROM staged_songs AS s
    UNION ALL
    SELECT table_name, step, sound, rejected, sound FROM star_loads
),
etl_steps AS (
    SELECT table_name, step,
           CASE WHEN step = failed_step THEN 'failed' WHEN step > failed_step THEN 'skipped' ELSE 'loaded' END
               AS status,
           if(status = 'loaded', sound, 0) AS row_count, if(status = 'loaded', different, 0) AS distinct_rows
    FROM (SELECT *, min(step) FILTER (rejected > 0) OVER () AS failed_step FROM all_loads)
)
