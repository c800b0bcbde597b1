-- uses: history, star
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, song_id FROM facts WHERE song_id IS NOT NULL) QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b USING (song_id)
WHERE a.user_id < b.user_id GROUP BY a.user_id, b.user_id HAVING jaccard >= 0.5
