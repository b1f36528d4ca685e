-- uses: excess_returns
WITH fits AS (
    SELECT
        ticker,
        count(*) AS n,
        regr_intercept(excess_return, excess_market) AS alpha,
        regr_slope(excess_return, excess_market) AS beta,
        nullif(corr(excess_return, excess_market), 'nan') ** 2 AS r2
    FROM excess_returns
    GROUP BY ticker
    HAVING n >= 50 AND min(excess_market) < max(excess_market)
)
SELECT
    ticker, n, alpha, beta, r2,
    avg(excess_return - beta * excess_market) AS mean_ar,
    stddev_samp(excess_return - beta * excess_market) AS std_ar,
    CASE WHEN beta > 1.5 THEN 'high' WHEN beta > 1 THEN 'medium' ELSE 'low' END AS beta_band,
    row_number() OVER (ORDER BY beta DESC, ticker) AS beta_rank
FROM fits JOIN excess_returns USING (ticker)
GROUP BY ticker, n, alpha, beta, r2
