-- uses: history, star
SELECT *, if(length(title) > 500, 'too_long', 'missing_value') AS reason,
       CASE
           WHEN title IS NULL OR length(title) > 500 THEN 'title'
           WHEN artist_id IS NULL THEN 'artist_id'
           WHEN duration IS NULL THEN 'duration'
       END AS column_name
FROM song_rows WHERE column_name IS NOT NULL
