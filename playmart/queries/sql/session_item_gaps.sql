SELECT userid AS user_id, sessionid AS session_id, min(iteminsession) AS first_item, max(iteminsession) AS last_item,
       last_item::BIGINT - first_item + 1 - count(DISTINCT iteminsession) AS missing_items,
       count(*) - count(DISTINCT iteminsession) AS extra_rows
FROM activity_log WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND iteminsession >= 0
GROUP BY userid, sessionid HAVING missing_items > 0 OR extra_rows > 0
