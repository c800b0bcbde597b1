-- uses: log
SELECT *, (SELECT count(*) FROM plays WHERE artist = artist_name AND song = title AND length = duration) AS plays
FROM (
    SELECT artist_name, title, duration, count(DISTINCT (song_id, artist_id)) AS candidates
    FROM song_catalog GROUP BY ALL
)
WHERE candidates > 1 AND artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
