-- uses: log
SELECT DISTINCT event_id, song_id, artist_id
FROM plays JOIN song_catalog ON artist = artist_name AND song = title AND length = duration
