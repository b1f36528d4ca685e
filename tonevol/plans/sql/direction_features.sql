-- uses: clean_panel
WITH labelled AS (
    SELECT
        ticker, date, vix, treasury_yield, covid_trend, volatility_21d, parkinson_vol, returns,
        volume_change, intraday_range, polygon_sentiment_mean, polygon_positive_pct,
        polygon_negative_pct, fear_greed_numeric, fear_greed_value::DOUBLE AS fear_greed_value,
        if(lead(parkinson_vol) OVER (PARTITION BY ticker ORDER BY date) > parkinson_vol, 1, 0) AS vol_up
    FROM clean_panel
),
complete AS (SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL),
cutoff AS (SELECT list(date ORDER BY date)[4 * (count(*) - 1) // 5 + 1] FROM complete)
SELECT *, if(date <= (FROM cutoff), 'train', 'test') AS split FROM complete
