-- uses: excess_returns
SELECT
    ticker,
    date,
    (count(*) OVER span)::INT AS n,
    CASE WHEN min(excess_market) OVER span < max(excess_market) OVER span
        THEN regr_slope(excess_return, excess_market) OVER span END AS beta,
    avg(excess_return) OVER span - beta * avg(excess_market) OVER span AS alpha
FROM excess_returns
WINDOW span AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)
QUALIFY n >= 50
