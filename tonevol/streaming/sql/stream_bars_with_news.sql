-- uses: price_features, ticker_news_days
SELECT
    ticker,
    date,
    intraday_range,
    coalesce(n, 0) AS article_count,
    coalesce(negatives, 0) AS negative_count,
    sentiment_mean
FROM price_features LEFT JOIN ticker_news_days USING (ticker, date)
