-- uses: history, star
SELECT * FROM facts WHERE start_time IS NOT NULL AND user_id IS NOT NULL
