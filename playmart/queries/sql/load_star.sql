-- uses: history, star, verdicts
SELECT table_name, sound AS row_count, rejected, distinct_keys FROM star_loads
