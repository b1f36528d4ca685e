-- uses: rated_posts
SELECT
    ticker,
    date,
    count(*) AS post_count,
    avg(score) AS sentiment_mean,
    stddev_samp(score) AS sentiment_std,
    avg(is_pos) AS positive_pct,
    avg(is_neg) AS negative_pct
FROM (SELECT DISTINCT * FROM rated_posts WHERE ticker IS NOT NULL)
GROUP BY ticker, date
