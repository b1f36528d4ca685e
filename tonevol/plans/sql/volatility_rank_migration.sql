-- uses: yearly_volatility_ranks
WITH moves AS (
    SELECT later.calendar_year, earlier.band AS from_band, later.band AS to_band, count(*) AS n_tickers
    FROM yearly_volatility_ranks AS later
    LEFT JOIN yearly_volatility_ranks AS earlier
        ON earlier.ticker = later.ticker AND earlier.calendar_year = later.calendar_year - 1
    GROUP BY ALL
)
SELECT *, 100 * n_tickers / sum(n_tickers) OVER (PARTITION BY calendar_year, from_band) AS share_pct FROM moves
