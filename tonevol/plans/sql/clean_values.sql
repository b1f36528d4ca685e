-- One row per clean panel row and analysed variable, nulls included.
-- uses: clean_panel
SELECT ticker, date, variable, value
FROM (SELECT * REPLACE (fear_greed_value::DOUBLE AS fear_greed_value) FROM clean_panel)
UNPIVOT INCLUDE NULLS (value FOR variable IN (
    volatility_21d, parkinson_vol, returns, intraday_range, vix, treasury_yield, covid_trend,
    fear_greed_value, fear_greed_numeric,
    polygon_sentiment_mean, polygon_positive_pct, polygon_negative_pct
))
