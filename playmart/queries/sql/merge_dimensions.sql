-- uses: batches
WITH candidates (table_name, content, is_new) AS (
    SELECT 'users', json_array(userid, firstname, lastname, gender, level), new_event
    FROM all_plays WHERE userid IS NOT NULL
    UNION ALL
    SELECT 'songs', json_array(song_id, title, artist_id, year, duration), new_song
    FROM all_songs WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
    UNION ALL
    SELECT 'artists', json_array(artist_id, artist_name, artist_location, artist_latitude, artist_longitude), new_song
    FROM all_songs WHERE artist_id IS NOT NULL
    UNION ALL
    SELECT 'time', json_array(ts // 1000), new_event FROM all_plays WHERE ts IS NOT NULL
),
origins AS (
    SELECT table_name, content::VARCHAR AS content, bool_or(NOT is_new) AS in_history, bool_or(is_new) AS in_batch
    FROM candidates GROUP BY ALL
)
SELECT table_name, count(*) FILTER (in_history) AS rows_before, count(*) FILTER (in_batch) AS batch_rows,
       count(*) FILTER (NOT in_history) AS rows_added, count(content) AS rows_after
FROM (SELECT unnest(['users', 'songs', 'artists', 'time']) AS table_name) LEFT JOIN origins USING (table_name)
GROUP BY table_name
