-- uses: history, star
SELECT * FROM time_rows WHERE start_time IS NOT NULL
