sound_facts AS (
    SELECT * FROM facts WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND (length(level) > 4) IS NOT TRUE
)
