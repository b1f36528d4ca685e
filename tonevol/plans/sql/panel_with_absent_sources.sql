-- uses: build_panel
(FROM build_panel LIMIT 0)
UNION ALL BY NAME
SELECT
    *,
    'none' AS twitter_source,
    concat_ws(
        ',',
        if(volatility_21d IS NULL, 'volatility_21d', NULL),
        if(parkinson_vol IS NULL, 'parkinson_vol', NULL),
        if(vix IS NULL, 'vix', NULL),
        if(treasury_yield IS NULL, 'treasury_yield', NULL),
        'fear_greed_value,news_sentiment_mean,twitter_sentiment_mean,polygon_sentiment_mean'
    ) AS missing_flags
FROM price_features LEFT JOIN macro_series USING (date)
