star_faults (table_name, key_value, incomplete, too_long) AS (
    SELECT 'songplays', (row_number() OVER ())::VARCHAR, start_time IS NULL OR user_id IS NULL, length(level) > 4
    FROM facts
    UNION ALL
    SELECT 'users', user_id::VARCHAR, false, length(gender) > 1 OR length(level) > 4 FROM user_rows
    UNION ALL
    SELECT 'songs', song_id, title IS NULL OR artist_id IS NULL OR duration IS NULL, length(title) > 500 FROM song_rows
    UNION ALL
    SELECT 'artists', artist_id, false, length(name) > 500 OR length(location) > 500 FROM artist_rows
    UNION ALL
    SELECT 'time', start_time::VARCHAR, start_time IS NULL, false FROM time_rows
),
star_verdicts AS (SELECT *, (incomplete OR too_long) IS TRUE AS bad FROM star_faults),
star_loads AS (
    SELECT table_name, step, count(*) FILTER (NOT bad) AS sound, count(*) FILTER (bad) AS rejected,
           count(*) FILTER (incomplete) AS incomplete_rows, count(DISTINCT key_value) FILTER (NOT bad) AS distinct_keys
    FROM (VALUES ('songplays', 3), ('users', 4), ('songs', 5), ('artists', 6), ('time', 7)) AS steps (table_name, step)
    LEFT JOIN star_verdicts USING (table_name)
    GROUP BY ALL
)
