-- uses: sentiment_days
SELECT
    ticker,
    sent_group,
    count(*) AS n,
    avg(vol_next) AS mean_vol_next,
    1.96 * stddev_samp(vol_next) / sqrt(n) AS half_width
FROM sentiment_days
GROUP BY ticker, sent_group
