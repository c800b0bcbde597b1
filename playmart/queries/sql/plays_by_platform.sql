-- uses: history, star, platform
SELECT platform, level, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM platform_facts GROUP BY ALL
