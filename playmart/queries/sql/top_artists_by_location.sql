-- uses: history, star
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::INT AS artist_rank,
       artist_id, name, plays, plays / (sum(plays) OVER (PARTITION BY location))::DOUBLE AS share
FROM (SELECT location, artist_id, count(*) AS plays FROM facts WHERE location IS NOT NULL GROUP BY ALL)
JOIN (SELECT artist_id, min(name) AS name FROM artist_rows GROUP BY artist_id) USING (artist_id)
QUALIFY artist_rank <= 10
