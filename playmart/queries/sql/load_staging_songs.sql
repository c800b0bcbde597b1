-- uses: lines, delivery
SELECT * FROM staged_songs WHERE NOT EXISTS (FROM song_records WHERE reason IS NOT NULL AND NOT salvaged)
