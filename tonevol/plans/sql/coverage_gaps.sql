-- uses: source_runs
SELECT
    ticker, column_name, first_date, last_date, sessions,
    if(opens, if(closes, 'whole', 'leading'), if(closes, 'trailing', 'inner')) AS kind
FROM source_runs
WHERE value IS NULL
