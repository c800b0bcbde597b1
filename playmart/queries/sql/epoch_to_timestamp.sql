-- uses: seconds
SELECT event_id, start_time FROM seconds
