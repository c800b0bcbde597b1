-- uses: history, star
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM facts)
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_sessions,
           count(*) / (max(a.sessions) + max(b.sessions) - count(*)) AS jaccard
    FROM members AS a JOIN members AS b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id GROUP BY a.artist_id, b.artist_id
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY shared_sessions DESC, similar_artist_id))::INT
           AS similar_rank,
       similar_artist_id, shared_sessions, jaccard
FROM pairs QUALIFY similar_rank <= 5
