-- uses: history, star, sound_facts
SELECT year, month, day, hour, weekday,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM sound_facts JOIN time_rows USING (start_time)
WHERE start_time::DATE BETWEEN '2024-12-28' AND '2025-01-03'
GROUP BY ALL
