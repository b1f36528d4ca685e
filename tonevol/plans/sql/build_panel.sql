-- uses: price_features, macro_series, daily_search_trend, daily_fear_greed
-- uses: daily_post_sentiment, daily_news_sentiment
SELECT
    *,
    polygon_sentiment_mean AS news_sentiment_mean,
    polygon_positive_pct AS news_positive_pct,
    polygon_negative_pct AS news_negative_pct,
    polygon_article_count AS news_count,
    coalesce(nullif(concat_ws(
        ',',
        if(volatility_21d IS NULL, 'volatility_21d', NULL),
        if(parkinson_vol IS NULL, 'parkinson_vol', NULL),
        if(vix IS NULL, 'vix', NULL),
        if(treasury_yield IS NULL, 'treasury_yield', NULL),
        if(fear_greed_value IS NULL, 'fear_greed_value', NULL),
        if(news_sentiment_mean IS NULL, 'news_sentiment_mean', NULL),
        if(twitter_sentiment_mean IS NULL, 'twitter_sentiment_mean', NULL),
        if(polygon_sentiment_mean IS NULL, 'polygon_sentiment_mean', NULL)
    ), ''), 'none') AS missing_flags
FROM price_features
LEFT JOIN macro_series USING (date)
LEFT JOIN daily_search_trend USING (date)
LEFT JOIN daily_fear_greed USING (date)
LEFT JOIN daily_post_sentiment USING (date)
LEFT JOIN daily_news_sentiment USING (date)
