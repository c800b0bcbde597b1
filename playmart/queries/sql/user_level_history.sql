-- uses: batches
WITH sightings AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM all_events WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY userid, ts
),
starts AS (SELECT * FROM sightings QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER periods)::INT AS period_no, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER periods) AS valid_to
FROM starts WINDOW periods AS (PARTITION BY user_id ORDER BY ts)
