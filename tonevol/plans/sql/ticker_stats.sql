-- uses: clean_panel
SELECT
    ticker,
    count(*) AS n,
    avg(volatility_21d) AS mean_vol,
    median(volatility_21d) AS median_vol,
    max(volatility_21d) AS max_vol,
    avg(returns) AS mean_return,
    stddev_samp(returns) AS std_return,
    mean_return / nullif(std_return, 0) * sqrt(252) AS sharpe,
    row_number() OVER (ORDER BY round(mean_vol, 9) DESC, ticker) AS position
FROM clean_panel
GROUP BY ticker
