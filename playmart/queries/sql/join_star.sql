-- uses: history, star
SELECT start_time, user_id, song_id, title, s.year AS release_year, t.year AS play_year, weekday
FROM facts JOIN song_rows AS s USING (song_id) JOIN time_rows AS t USING (start_time)
