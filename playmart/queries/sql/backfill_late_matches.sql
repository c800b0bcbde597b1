-- uses: batches
SELECT * EXCLUDE (new_event, new_song) FROM all_matches WHERE NOT new_event AND new_song
EXCEPT
SELECT * EXCLUDE (new_event, new_song) FROM all_matches WHERE NOT new_event AND NOT new_song
