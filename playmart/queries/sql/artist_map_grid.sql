-- uses: history, star
WITH positions AS (
    SELECT * FROM artist_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY latitude, longitude) = 1
)
SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(DISTINCT p.artist_id) AS artists,
       count(f.artist_id) AS plays, count(DISTINCT user_id) AS listeners
FROM positions AS p LEFT JOIN facts AS f ON f.artist_id = p.artist_id
GROUP BY ALL
