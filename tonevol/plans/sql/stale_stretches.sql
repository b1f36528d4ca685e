-- uses: source_runs
SELECT ticker, column_name, first_date, last_date, sessions, value, closes AS ongoing
FROM source_runs
WHERE value IS NOT NULL AND sessions >= 10
