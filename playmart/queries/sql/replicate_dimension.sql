-- uses: history, star
SELECT name, count(*) AS count FROM facts JOIN artist_rows USING (artist_id) GROUP BY name
