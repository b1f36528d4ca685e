-- The key variables' values, each beside its variable's quartiles.
-- uses: clean_values
SELECT
    ticker,
    date,
    variable,
    value,
    quantile_cont(value, 0.25) OVER whole AS q1,
    quantile_cont(value, 0.5) OVER whole AS median,
    quantile_cont(value, 0.75) OVER whole AS q3
FROM clean_values
WHERE variable IN (
    'volatility_21d', 'parkinson_vol', 'returns', 'vix', 'polygon_sentiment_mean', 'fear_greed_value'
)
WINDOW whole AS (PARTITION BY variable)
