-- uses: clean_panel
WITH grouped AS (
    SELECT
        ticker,
        date,
        polygon_sentiment_mean AS sentiment,
        lead(parkinson_vol) OVER (own ORDER BY date) AS vol_next,
        vix,
        covid_trend,
        CASE
            WHEN sentiment <= quantile_cont(sentiment, 0.25) OVER own THEN 'Negative (low)'
            WHEN sentiment <= quantile_cont(sentiment, 0.75) OVER own THEN 'Neutral'
            ELSE 'Positive (high)'
        END AS sent_group
    FROM clean_panel
    WINDOW own AS (PARTITION BY ticker)
)
SELECT
    *,
    abs(least(sentiment, median(sentiment) OVER own)) AS sent_neg,
    greatest(sentiment, median(sentiment) OVER own) AS sent_pos,
    if(vix > median(vix) OVER own, 'High VIX (Stress)', 'Low VIX (Calm)') AS regime,
    (regime = 'High VIX (Stress)')::INT AS regime_dummy,
    sentiment * regime_dummy + 0 AS sent_x_regime
FROM grouped
WHERE vol_next + sentiment + vix IS NOT NULL
WINDOW own AS (PARTITION BY ticker)
