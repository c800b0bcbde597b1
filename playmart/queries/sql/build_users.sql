-- uses: history, star
SELECT * FROM user_rows
