staged_events AS (SELECT * EXCLUDE (salvaged) FROM sound_events WHERE NOT salvaged),
staged_songs AS (SELECT * EXCLUDE (salvaged) FROM sound_songs WHERE NOT salvaged)
