-- uses: seconds
SELECT event_id, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year
FROM seconds
