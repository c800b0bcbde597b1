-- uses: seconds
SELECT event_id, dayname(start_time) AS weekday FROM seconds
