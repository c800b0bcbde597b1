-- uses: history, star
SELECT * FROM time_rows
