-- uses: crisis_rows
SELECT
    ticker,
    period_name,
    count(*) AS n,
    avg(volatility_21d) AS mean_vol,
    max(volatility_21d) AS max_vol,
    sum(returns) AS total_return,
    avg(polygon_sentiment_mean) AS mean_sentiment,
    nullif(corr(polygon_sentiment_mean, parkinson_vol), 'nan') AS r
FROM crisis_rows
GROUP BY ALL
