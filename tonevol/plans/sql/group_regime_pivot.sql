-- uses: sentiment_days
SELECT
    ticker,
    sent_group,
    avg(vol_next) FILTER (regime_dummy = 0) AS calm,
    avg(vol_next) FILTER (regime_dummy = 1) AS stress
FROM sentiment_days
GROUP BY ALL
