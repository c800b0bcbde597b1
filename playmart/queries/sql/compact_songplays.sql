-- uses: batches
SELECT DISTINCT * EXCLUDE (new_event, new_song) FROM all_matches WHERE NOT new_song
