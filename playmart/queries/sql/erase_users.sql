-- uses: history, star, verdicts, sound_facts
WITH leavers AS (SELECT userid FROM activity_delta WHERE page = 'Unsubscribe' AND userid IS NOT NULL),
fates (table_name, removed) AS (
    SELECT 'staging_events', userid IN (FROM leavers) FROM staged_events
    UNION ALL SELECT 'staging_songs', false FROM staged_songs
    UNION ALL SELECT 'songplays', user_id IN (FROM leavers) FROM sound_facts
    UNION ALL
    SELECT table_name, table_name = 'users' AND key_value IN (SELECT userid::VARCHAR FROM leavers)
    FROM star_verdicts WHERE NOT bad AND table_name IN ('users', 'songs', 'artists')
    UNION ALL
    SELECT 'time', bool_and((userid IN (FROM leavers)) IS TRUE)
    FROM staged_plays WHERE start_time IS NOT NULL GROUP BY start_time
)
SELECT names.table_name, count(fates.table_name) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM (SELECT table_name FROM star_loads UNION ALL VALUES ('staging_events'), ('staging_songs')) AS names
LEFT JOIN fates ON names.table_name = fates.table_name
GROUP BY names.table_name
