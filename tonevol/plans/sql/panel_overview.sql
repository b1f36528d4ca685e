-- uses: finite_panel, clean_panel
WITH staged AS (
    SELECT 'raw' AS stage, ticker, date, polygon_sentiment_mean FROM finite_panel
    UNION ALL
    SELECT 'clean', ticker, date, polygon_sentiment_mean FROM clean_panel
)
SELECT
    stage,
    count(ticker) AS n_rows,
    min(date) AS first_date,
    max(date) AS last_date,
    list_sort(list_distinct(list(ticker))) AS tickers,
    count(DISTINCT ticker) AS n_tickers,
    count(*) FILTER (ticker = 'SPY') AS benchmark_rows,
    count(DISTINCT polygon_sentiment_mean) AS distinct_sentiments
FROM (VALUES ('raw'), ('clean')) AS stages (stage) LEFT JOIN staged USING (stage)
GROUP BY stage
