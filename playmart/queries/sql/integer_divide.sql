-- uses: seconds
SELECT event_id, epoch_seconds FROM seconds
