-- uses: log
SELECT artist, song, length,
       CASE
           WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
           WHEN NOT EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'unknown_artist'
           WHEN NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song) THEN 'unknown_title'
           ELSE 'other_length'
       END AS reason,
       n AS plays, listeners
FROM (SELECT artist, song, length, count(*) AS n, count(DISTINCT userid) AS listeners FROM plays GROUP BY ALL)
WHERE NOT EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song AND duration = length)
