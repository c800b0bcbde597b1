weekend_chart AS (
    SELECT title, count(*) AS count
    FROM facts JOIN song_rows USING (song_id)
    WHERE isodow(start_time) >= 6
    GROUP BY title ORDER BY count DESC, title NULLS LAST LIMIT 10
)
