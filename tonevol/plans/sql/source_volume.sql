-- uses: daily_post_sentiment, daily_news_sentiment
WITH counts AS (
    SELECT 'posts' AS source, coalesce(twitter_tweet_count, 0) AS n FROM daily_post_sentiment
    UNION ALL
    SELECT 'news', coalesce(polygon_article_count, 0) FROM daily_news_sentiment
)
SELECT source, sum(n)::BIGINT AS total, avg(n) AS mean_per_day, count(*) FILTER (n > 0) AS covered_days
FROM counts
GROUP BY source
