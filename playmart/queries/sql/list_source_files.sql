-- uses: lines
SELECT dataset, file_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM all_lines WHERE NOT salvaged GROUP BY ALL
