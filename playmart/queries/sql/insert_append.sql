SELECT * FROM song_catalog UNION ALL SELECT * FROM catalog_delta
