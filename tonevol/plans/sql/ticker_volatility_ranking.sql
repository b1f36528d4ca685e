-- uses: clean_panel
WITH placed AS (
    SELECT
        ticker,
        volatility_21d AS value,
        quantile_cont(value, 0.25) OVER own AS q1,
        quantile_cont(value, 0.5) OVER own AS median,
        quantile_cont(value, 0.75) OVER own AS q3,
        value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM clean_panel
    WINDOW own AS (PARTITION BY ticker)
)
SELECT
    ticker,
    row_number() OVER (ORDER BY round(median, 9) DESC, ticker) AS position,
    count(*) AS n, q1, median, q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_beyond,
    (SELECT quantile_cont(volatility_21d, 0.5) FROM clean_panel) AS overall_median
FROM placed
GROUP BY ticker, q1, median, q3
