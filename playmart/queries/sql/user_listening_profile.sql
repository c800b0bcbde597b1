-- uses: log
WITH once AS (
    SELECT *, count(artist) OVER (PARTITION BY userid, artist) AS artist_plays
    FROM (SELECT DISTINCT userid, sessionid, ts, day, artist, song, length FROM user_plays)
)
SELECT userid AS user_id, count(*) AS plays, count(DISTINCT day) AS active_days, count(DISTINCT artist) AS artists,
       coalesce(sum(length), 0)::DECIMAL(28, 5) AS total_length, min(day) AS first_date, max(day) AS last_date,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist
FROM once GROUP BY userid
