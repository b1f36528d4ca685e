-- The correlations' standard errors, clustered by ticker and by month.
-- uses: influence_pairs
WITH standardized AS (
    SELECT
        driver,
        target,
        ticker,
        date_trunc('month', date) AS month,
        count(*) OVER pair AS n,
        corr(x, y) OVER pair AS r,
        (x - avg(x) OVER pair) / stddev_pop(x) OVER pair AS zx,
        (y - avg(y) OVER pair) / stddev_pop(y) OVER pair AS zy
    FROM influence_pairs
    WHERE x IS NOT NULL
    WINDOW pair AS (PARTITION BY driver, target)
),
totals AS (
    SELECT
        driver, target, n, r,
        grouping(ticker, month) AS level,
        sum(zx * zy - r / 2 * (zx * zx + zy * zy)) / n AS total
    FROM standardized
    GROUP BY driver, target, n, r, GROUPING SETS ((ticker, month), (ticker), (month))
),
variances AS (
    SELECT driver, target, n, r, level, count(*) AS clusters, sum(total * total) * clusters / (clusters - 1) AS v
    FROM totals
    GROUP BY driver, target, n, r, level
)
SELECT
    driver,
    target,
    cells.n,
    cells.r,
    tickers.clusters AS n_tickers,
    months.clusters AS n_months,
    sqrt((1 - cells.r * cells.r) / (cells.n - 2)) AS naive_error,
    sqrt(greatest(tickers.v + months.v - cells.v, tickers.v, months.v)) AS error
FROM (FROM variances WHERE level = 0) AS cells
JOIN (FROM variances WHERE level = 1) AS tickers USING (driver, target)
JOIN (FROM variances WHERE level = 2) AS months USING (driver, target)
