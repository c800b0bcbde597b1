-- uses: log
SELECT song AS title, count(*) AS count FROM plays GROUP BY song ORDER BY count DESC, title NULLS LAST LIMIT 10
