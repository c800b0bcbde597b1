-- uses: log
SELECT day AS event_date, count(*) AS events, count(*) FILTER (lateness > 60000) AS over_minute,
       count(*) FILTER (lateness > 3600000) AS over_hour, count(*) FILTER (lateness > 86400000) AS over_day,
       max(lateness) AS max_lateness_ms
FROM (SELECT day, max(ts) OVER (ORDER BY event_id) - ts AS lateness FROM log WHERE ts IS NOT NULL)
GROUP BY day
