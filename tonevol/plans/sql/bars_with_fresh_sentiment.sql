-- uses: price_features, ticker_news_days, rated_posts
WITH post_days AS (
    SELECT ticker, date, avg(score) AS sentiment_mean, count(*) AS n FROM rated_posts GROUP BY ALL
)
SELECT
    bar.ticker,
    bar.date,
    parkinson_vol,
    if(bar.date - news.date <= 7, news.date, NULL) AS news_date,
    if(news_date IS NULL, NULL, news.sentiment_mean) AS news_mean,
    if(news_date IS NULL, 0, news.n) AS news_count,
    if(bar.date - post.date <= 7, post.date, NULL) AS post_date,
    if(post_date IS NULL, NULL, post.sentiment_mean) AS post_mean,
    if(post_date IS NULL, 0, post.n) AS post_count
FROM price_features AS bar
ASOF LEFT JOIN ticker_news_days AS news ON bar.ticker = news.ticker AND bar.date >= news.date
ASOF LEFT JOIN post_days AS post ON bar.ticker = post.ticker AND bar.date >= post.date
