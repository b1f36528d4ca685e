-- The bars with NaN and infinite prices as null.
SELECT * REPLACE (
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close
)
FROM price_bars
