-- uses: history, star, platform
WITH entries AS (
    SELECT unnest(['total', 'date', 'weekday', 'hour', 'level', 'platform', 'location', 'song', 'artist']) AS panel,
           unnest(['all', strftime(start_time, '%Y-%m-%d'), dayname(start_time), strftime(start_time, '%H'), level,
                   platform, location, song_id, artist_id]) AS item,
           level, user_id
    FROM platform_facts
),
names (panel, item, name) AS (
    SELECT 'song', song_id, min(title) FROM song_rows GROUP BY song_id
    UNION ALL
    SELECT 'artist', artist_id, min(name) FROM artist_rows GROUP BY artist_id
)
SELECT panel, item, coalesce(name, item) AS label, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM entries LEFT JOIN names USING (panel, item) GROUP BY ALL
