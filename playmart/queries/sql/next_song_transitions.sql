-- uses: log
WITH neighbours AS (
    SELECT artist, song, lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
    FROM user_plays WHERE sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    WINDOW in_session AS (PARTITION BY userid, sessionid ORDER BY ts, event_id)
),
counts AS (
    SELECT *, count(*) AS transitions FROM neighbours WHERE artist <> next_artist OR song <> next_song GROUP BY ALL
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INT
           AS next_rank,
       next_artist, next_song, transitions,
       transitions / (sum(transitions) OVER (PARTITION BY artist, song))::DOUBLE AS share
FROM counts QUALIFY next_rank <= 3
