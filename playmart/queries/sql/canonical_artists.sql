SELECT * EXCLUDE (songs), count(*) OVER (PARTITION BY artist_id) AS descriptions
FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
           artist_longitude AS longitude, count(DISTINCT song_id) AS songs
    FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY songs DESC, name, location, latitude, longitude) = 1
