-- uses: history, star
WITH weekly AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM facts WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS place FROM weekly
)
SELECT this.week_start, this.place AS chart_rank, this.song_id, this.plays, this.listeners,
       earlier.place AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
