-- uses: lines, line_times
SELECT userid, page, ts, registration FROM line_times WHERE NOT EXISTS (FROM line_times WHERE bad)
