-- uses: lines
SELECT file_path, count(r.line_no) AS records, count(reason) AS bad_lines,
       if(bad_lines = 0, 'loaded', 'held') AS status, if(bad_lines = 0, count(r.line_no), 0) AS rows_stored
FROM (SELECT DISTINCT file_path FROM salvaged_lines)
LEFT JOIN (SELECT * FROM records WHERE salvaged) AS r USING (file_path)
GROUP BY file_path
