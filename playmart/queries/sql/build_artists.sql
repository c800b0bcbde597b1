-- uses: history, star
SELECT * FROM artist_rows
