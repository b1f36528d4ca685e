-- uses: usable_bars
WITH bars AS (
    SELECT date, ticker, open, high, low, close, volume
    FROM usable_bars
    WHERE date >= '2020-01-01' AND date < '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id) = 1
),
ratios AS (
    SELECT
        *,
        close / nullif(lag(close) OVER timeline, 0) AS price_ratio,
        volume / nullif(lag(volume) OVER timeline, 0) AS volume_ratio,
        high / nullif(low, 0) AS range_ratio
    FROM bars
    WINDOW timeline AS (PARTITION BY ticker ORDER BY date)
),
logs AS (
    SELECT
        *,
        ln(if(price_ratio > 0, price_ratio, NULL)) AS returns,
        abs(ln(if(range_ratio > 0, range_ratio, NULL))) AS log_range
    FROM ratios
)
SELECT
    date, ticker, open, high, low, close, volume, returns,
    if(count(returns) OVER recent = 21, stddev_samp(returns) OVER recent * sqrt(252), NULL)
        AS volatility_21d,
    if(count(log_range) OVER recent = 21, avg(log_range) OVER recent * sqrt(252 / (4 * ln(2))), NULL)
        AS parkinson_vol,
    ln(if(volume_ratio > 0, volume_ratio, NULL)) AS volume_change,
    (high - low) / nullif(close, 0) AS intraday_range
FROM logs
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING)
