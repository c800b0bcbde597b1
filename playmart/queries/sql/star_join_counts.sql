-- uses: history, star
SELECT gender, a.location AS artist_location, weekday, count(*) AS joined_rows, count(DISTINCT f) AS facts
FROM facts AS f
JOIN user_rows USING (user_id) JOIN artist_rows AS a USING (artist_id) JOIN time_rows USING (start_time)
GROUP BY ALL
