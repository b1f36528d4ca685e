-- uses: clean_values
WITH placed AS (
    SELECT *, list_position([
        'volatility_21d', 'parkinson_vol', 'returns', 'intraday_range', 'vix', 'treasury_yield',
        'covid_trend', 'fear_greed_value', 'fear_greed_numeric',
        'polygon_sentiment_mean', 'polygon_positive_pct', 'polygon_negative_pct'
    ], variable) AS place
    FROM clean_values
)
SELECT
    a.variable AS variable_a,
    b.variable AS variable_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'nan') AS r
FROM placed AS a JOIN placed AS b ON a.ticker = b.ticker AND a.date = b.date AND a.place > b.place
GROUP BY ALL
