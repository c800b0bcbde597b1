-- uses: lines, delivery
SELECT * FROM staged_events
