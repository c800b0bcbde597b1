-- uses: history, star
SELECT * FROM facts
