all_events AS (SELECT *, false AS new_event FROM activity_log UNION ALL SELECT *, true FROM activity_delta),
all_songs AS (SELECT *, false AS new_song FROM song_catalog UNION ALL SELECT *, true FROM catalog_delta),
all_plays AS (SELECT * FROM all_events WHERE page = 'NextSong'),
all_matches (start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, new_event, new_song) AS (
    SELECT epoch_ms(ts // 1000 * 1000), userid, level, song_id, artist_id, sessionid, location, useragent,
           new_event, new_song
    FROM all_plays JOIN all_songs ON artist = artist_name AND song = title AND length = duration
    WHERE ts IS NOT NULL AND userid IS NOT NULL
)
