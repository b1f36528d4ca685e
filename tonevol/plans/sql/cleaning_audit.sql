-- uses: finite_panel
WITH marked AS (SELECT *, volatility_21d + parkinson_vol IS NOT NULL AS usable FROM finite_panel)
SELECT
    ticker,
    count(*) AS rows_in,
    count(*) FILTER (NOT usable) AS dropped_no_volatility,
    count(*) FILTER (usable) - count(DISTINCT date) FILTER (usable) AS dropped_repeats,
    count(DISTINCT date) FILTER (usable) AS rows_out
FROM marked
GROUP BY ticker
