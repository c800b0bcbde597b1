-- uses: log
SELECT event_id, song_id, abs(duration - length)::DECIMAL(18, 5) AS length_gap
FROM plays LEFT JOIN (SELECT * FROM song_catalog WHERE song_id IS NOT NULL)
    ON nfc_normalize(lower(trim(artist, ' '))) = nfc_normalize(lower(trim(artist_name, ' ')))
    AND nfc_normalize(lower(trim(song, ' '))) = nfc_normalize(lower(trim(title, ' ')))
    AND duration >= length - 1 AND duration <= length + 1
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY length_gap, song_id) = 1
