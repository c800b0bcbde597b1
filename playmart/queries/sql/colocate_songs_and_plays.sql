-- uses: history, star
SELECT s.*, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM song_rows AS s JOIN facts USING (song_id)
GROUP BY ALL
