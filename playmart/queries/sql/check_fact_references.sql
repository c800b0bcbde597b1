-- uses: history, star, verdicts
WITH keys AS (
    SELECT unnest(['users', 'songs', 'artists', 'time']) AS table_name,
           unnest([user_id::VARCHAR, song_id, artist_id, start_time::VARCHAR]) AS key_value, true AS is_fact
    FROM facts WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND coalesce(length(level), 0) <= 4
),
stored AS (SELECT table_name, key_value, count(*) AS n FROM star_verdicts WHERE NOT bad GROUP BY ALL)
SELECT table_name AS dimension, count(*) FILTER (is_fact AND key_value IS NULL) AS null_key,
       count(key_value) FILTER (n IS NULL) AS no_match, count(*) FILTER (n = 1) AS one_match,
       count(*) FILTER (n > 1) AS many_matches
FROM (SELECT unnest(['users', 'songs', 'artists', 'time']) AS table_name)
LEFT JOIN keys USING (table_name) LEFT JOIN stored USING (table_name, key_value)
GROUP BY table_name
