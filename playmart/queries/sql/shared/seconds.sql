seconds AS (
    SELECT event_id, ts // 1000 AS epoch_seconds, epoch_ms(epoch_seconds * 1000) AS start_time FROM activity_log
)
