-- uses: usable_bars
SELECT
    ticker, date, bar_id, open, high, low, close, volume,
    count(*) OVER (PARTITION BY ticker, date) AS versions
FROM usable_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
