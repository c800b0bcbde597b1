staged_events AS (
    SELECT * EXCLUDE (event_id) FROM activity_log
    UNION ALL SELECT * EXCLUDE (salvaged) FROM sound_events WHERE NOT salvaged
),
staged_songs AS (SELECT * FROM song_catalog UNION ALL SELECT * EXCLUDE (salvaged) FROM sound_songs WHERE NOT salvaged)
