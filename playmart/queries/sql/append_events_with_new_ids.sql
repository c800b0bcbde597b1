SELECT * EXCLUDE (event_id), false AS is_new FROM activity_log
UNION ALL
SELECT * EXCLUDE (event_id), true FROM activity_delta
