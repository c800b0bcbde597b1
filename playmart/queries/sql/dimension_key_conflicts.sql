-- uses: history, star
WITH cells (table_name, key_value, column_name, value) AS (
    SELECT 'users', user_id::VARCHAR, unnest(['first_name', 'last_name', 'gender', 'level']),
           unnest([first_name, last_name, gender, level])
    FROM user_rows
    UNION ALL
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR, duration::VARCHAR])
    FROM song_rows
    UNION ALL
    SELECT 'artists', artist_id, unnest(['name', 'location', 'latitude', 'longitude']),
           unnest([name, location, latitude::VARCHAR, longitude::VARCHAR])
    FROM artist_rows
),
variety AS (
    SELECT table_name, key_value, column_name, count(*) AS versions, count(DISTINCT [value]) AS different
    FROM cells GROUP BY ALL
)
SELECT table_name, key_value, versions, string_agg(column_name, ',' ORDER BY column_name) AS differing
FROM variety WHERE different > 1 GROUP BY ALL
