-- uses: excess_returns, capm_fit
SELECT
    ticker, date, returns, market_return, rf_daily,
    rf_daily + beta * excess_market AS expected_return,
    returns - expected_return AS abnormal_return,
    sum(abnormal_return) OVER (PARTITION BY ticker ORDER BY date) AS cumulative_ar
FROM excess_returns JOIN capm_fit USING (ticker)
