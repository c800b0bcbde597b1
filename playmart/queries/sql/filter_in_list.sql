-- uses: history, star
SELECT * FROM time_rows WHERE isodow(start_time) >= 6
