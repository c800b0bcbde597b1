-- uses: batches
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts,
       CASE
           WHEN NOT new_event THEN 'kept'
           WHEN bool_and(new_event) OVER (PARTITION BY userid) THEN 'inserted'
           ELSE 'updated'
       END AS action
FROM all_plays WHERE userid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, new_event, event_id DESC) = 1
