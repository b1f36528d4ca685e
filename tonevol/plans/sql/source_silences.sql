-- uses: daily_post_sentiment, daily_news_sentiment
WITH silent_days AS (
    SELECT 'posts' AS source, date FROM daily_post_sentiment WHERE coalesce(twitter_tweet_count, 0) = 0
    UNION ALL
    SELECT 'news', date FROM daily_news_sentiment WHERE coalesce(polygon_article_count, 0) = 0
),
numbered AS (
    SELECT *, date - row_number() OVER (PARTITION BY source ORDER BY date)::INT AS run FROM silent_days
)
SELECT source, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM numbered
GROUP BY source, run
