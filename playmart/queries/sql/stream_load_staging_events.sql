-- uses: lines, salvage
SELECT * FROM staged_events
