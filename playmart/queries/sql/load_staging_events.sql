-- uses: lines, delivery
SELECT * FROM staged_events WHERE NOT EXISTS (FROM log_records WHERE reason IS NOT NULL AND NOT salvaged)
