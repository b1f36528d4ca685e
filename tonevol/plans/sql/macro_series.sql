WITH quotes AS (
    SELECT symbol, date, if(isfinite(close), close, NULL) AS level
    FROM index_closes
    WHERE symbol IN ('^VIX', '^TNX') AND date >= '2020-01-01' AND date < '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quote_id) = 1
)
SELECT date, fear.level AS vix, bond.level AS treasury_yield
FROM (FROM quotes WHERE symbol = '^VIX') AS fear
FULL JOIN (FROM quotes WHERE symbol = '^TNX') AS bond USING (date)
