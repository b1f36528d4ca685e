-- uses: missing_cells
SELECT
    owner AS ticker,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_missing) AS present_n,
    100 * present_n / n_rows AS present_pct,
    100 * sum(present_n) OVER panel / sum(n_rows) OVER panel AS panel_pct
FROM missing_cells
WHERE column_name IN (
    'news_sentiment_mean', 'twitter_sentiment_mean', 'polygon_sentiment_mean', 'fear_greed_value', 'vix'
)
GROUP BY owner, column_name
WINDOW panel AS (PARTITION BY column_name)
