-- uses: history, star
SELECT *, (SELECT min(title) FROM song_rows AS s WHERE s.song_id = f.song_id) AS title,
       (SELECT min(name) FROM artist_rows AS a WHERE a.artist_id = f.artist_id) AS artist_name,
       (SELECT min(gender) FROM user_rows AS u WHERE u.user_id = f.user_id) AS gender, dayname(start_time) AS weekday
FROM facts AS f
