WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL
),
reachable (artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, far.artist_id
    FROM reachable AS r JOIN names AS near ON near.artist_id = r.other JOIN names AS far USING (name)
)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY artist_id
