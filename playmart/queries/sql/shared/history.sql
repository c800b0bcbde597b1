staged_events AS (SELECT * FROM activity_log),
staged_songs AS (SELECT * FROM song_catalog)
