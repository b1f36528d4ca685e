-- uses: clean_panel
WITH medians AS (
    SELECT ticker, year(date)::INT AS calendar_year, count(*) AS n, quantile_cont(volatility_21d, 0.5) AS median
    FROM clean_panel
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY calendar_year ORDER BY round(median, 9) DESC) AS position,
        count(*) OVER (PARTITION BY calendar_year) AS n_tickers
    FROM medians
)
SELECT *, ((position - 1) * 5 // n_tickers + 1)::INT AS band FROM ranked
