-- The delivered panel with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(returns), returns, NULL) AS returns,
    if(isfinite(volatility_21d), volatility_21d, NULL) AS volatility_21d,
    if(isfinite(parkinson_vol), parkinson_vol, NULL) AS parkinson_vol,
    if(isfinite(volume_change), volume_change, NULL) AS volume_change,
    if(isfinite(intraday_range), intraday_range, NULL) AS intraday_range,
    if(isfinite(vix), vix, NULL) AS vix,
    if(isfinite(treasury_yield), treasury_yield, NULL) AS treasury_yield,
    if(isfinite(covid_trend), covid_trend, NULL) AS covid_trend,
    if(isfinite(fear_greed_numeric), fear_greed_numeric, NULL) AS fear_greed_numeric,
    if(isfinite(twitter_sentiment_mean), twitter_sentiment_mean, NULL) AS twitter_sentiment_mean,
    if(isfinite(twitter_sentiment_std), twitter_sentiment_std, NULL) AS twitter_sentiment_std,
    if(isfinite(twitter_positive_pct), twitter_positive_pct, NULL) AS twitter_positive_pct,
    if(isfinite(twitter_negative_pct), twitter_negative_pct, NULL) AS twitter_negative_pct,
    if(isfinite(polygon_sentiment_mean), polygon_sentiment_mean, NULL) AS polygon_sentiment_mean,
    if(isfinite(polygon_positive_pct), polygon_positive_pct, NULL) AS polygon_positive_pct,
    if(isfinite(polygon_negative_pct), polygon_negative_pct, NULL) AS polygon_negative_pct,
    if(isfinite(news_sentiment_mean), news_sentiment_mean, NULL) AS news_sentiment_mean,
    if(isfinite(news_positive_pct), news_positive_pct, NULL) AS news_positive_pct,
    if(isfinite(news_negative_pct), news_negative_pct, NULL) AS news_negative_pct
)
FROM saved_panel
