-- uses: lines
SELECT file_path, line_no, reason, column_name FROM records WHERE salvaged AND reason IS NOT NULL
