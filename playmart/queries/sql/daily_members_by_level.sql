-- uses: log
WITH sightings AS (
    SELECT userid, day, max(level) AS level, lag(max(level)) OVER in_time AS level_before,
           lead(day) OVER in_time AS next_day
    FROM log WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid, ts, day WINDOW in_time AS (PARTITION BY userid ORDER BY ts)
),
days AS (
    SELECT day AS event_date, count(*) FILTER (level > level_before) AS upgrades,
           count(*) FILTER (level < level_before) AS downgrades
    FROM sightings GROUP BY day
)
SELECT event_date, count(*) FILTER (level = 'free') AS free_members, count(*) FILTER (level = 'paid') AS paid_members,
       upgrades, downgrades
FROM days JOIN sightings ON day <= event_date AND coalesce(next_day, 'infinity') > event_date
GROUP BY ALL
