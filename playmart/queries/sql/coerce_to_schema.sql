-- uses: lines
SELECT * EXCLUDE (salvaged) FROM song_records WHERE salvaged
