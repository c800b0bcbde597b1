-- uses: batches
WITH origins AS (
    SELECT song_id, title, artist_id, year, duration, bool_or(NOT new_song) AS in_history, bool_or(new_song) AS in_batch
    FROM all_songs WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
    GROUP BY ALL
)
SELECT song_id, title, artist_id, year, duration,
       CASE
           WHEN NOT bool_or(in_history) OVER song THEN 'inserted'
           WHEN in_batch AND bool_or(in_history <> in_batch) OVER song THEN 'updated'
           ELSE 'kept'
       END AS action
FROM origins
WINDOW song AS (PARTITION BY song_id)
QUALIFY in_batch = bool_or(in_batch) OVER song
