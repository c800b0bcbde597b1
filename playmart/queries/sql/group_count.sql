SELECT page, level, count(*) AS count FROM activity_log GROUP BY ALL
