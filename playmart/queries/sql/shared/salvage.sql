staged_events AS (SELECT * EXCLUDE (salvaged) FROM sound_events),
staged_songs AS (SELECT * EXCLUDE (salvaged) FROM sound_songs)
