-- uses: batches
SELECT * EXCLUDE (new_event, new_song), bool_and(new_event) AS is_new FROM all_matches WHERE NOT new_song GROUP BY ALL
