-- uses: history, star
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) AS checked_rows,
       count(*) - count(start_time) AS null_rows
FROM facts
UNION ALL SELECT 'songplays', 'user_id', count(*), count(*) - count(user_id) FROM facts
UNION ALL SELECT 'users', 'user_id', count(*), count(*) - count(user_id) FROM user_rows
UNION ALL SELECT 'songs', 'song_id', count(*), count(*) - count(song_id) FROM song_rows
UNION ALL SELECT 'songs', 'title', count(*), count(*) - count(title) FROM song_rows
UNION ALL SELECT 'songs', 'artist_id', count(*), count(*) - count(artist_id) FROM song_rows
UNION ALL SELECT 'songs', 'duration', count(*), count(*) - count(duration) FROM song_rows
UNION ALL SELECT 'artists', 'artist_id', count(*), count(*) - count(artist_id) FROM artist_rows
UNION ALL SELECT 'time', 'start_time', count(*), count(*) - count(start_time) FROM time_rows
