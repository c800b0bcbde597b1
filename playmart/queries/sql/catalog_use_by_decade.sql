-- uses: history, star
SELECT decade, count(DISTINCT s.song_id) AS songs, count(DISTINCT f.song_id) AS played_songs, count(f.song_id) AS plays
FROM (SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade FROM song_rows GROUP BY song_id) AS s
LEFT JOIN facts AS f ON f.song_id = s.song_id
GROUP BY decade
