-- uses: log
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM user_plays QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, event_id DESC) = 1
