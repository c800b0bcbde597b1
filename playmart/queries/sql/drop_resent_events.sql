SELECT min(event_id) AS event_id, * EXCLUDE (event_id), count(*) AS copies FROM activity_log GROUP BY ALL
