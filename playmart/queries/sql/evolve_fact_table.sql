-- uses: history, star
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent, length, iteminsession AS item_in_session
FROM staged_plays JOIN staged_songs ON artist = artist_name AND song = title AND length = duration
WHERE start_time IS NOT NULL AND userid IS NOT NULL AND (length(level) > 4) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY start_time, userid, level, song_id, artist_id, sessionid, location, useragent ORDER BY ts, event_id
) = 1
