-- uses: sentiment_days
WITH fits AS (
    SELECT
        ticker, regime, min(sentiment) AS lo, max(sentiment) AS hi,
        regr_slope(vol_next, sentiment) AS slope, regr_intercept(vol_next, sentiment) AS intercept
    FROM sentiment_days
    GROUP BY ticker, regime
    HAVING stddev_samp(sentiment) > 1e-8
)
SELECT ticker, regime, point_no, lo + point_no * (hi - lo) / 99 AS x, intercept + slope * x AS fitted
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM fits)
