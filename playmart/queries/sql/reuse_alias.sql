-- uses: seconds
SELECT event_id, start_time, hour(start_time)::INT AS hour, dayname(start_time) AS weekday
FROM seconds WHERE start_time IS NOT NULL
