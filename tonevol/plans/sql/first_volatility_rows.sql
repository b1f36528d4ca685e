-- uses: finite_panel
SELECT
    ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY date, row_id))::INT AS position,
    date, volatility_21d, vix, fear_greed_value,
    news_sentiment_mean, twitter_sentiment_mean, polygon_sentiment_mean, missing_flags
FROM finite_panel
WHERE volatility_21d IS NOT NULL
QUALIFY position <= 3
