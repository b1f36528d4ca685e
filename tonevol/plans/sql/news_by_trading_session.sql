-- uses: price_features, score_articles
WITH sessions AS (
    SELECT ticker, date, lag(date, 1, date - 1) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM price_features
)
SELECT
    sessions.ticker,
    sessions.date,
    count(score) AS article_count,
    count(score) FILTER (article.date < sessions.date) AS carried_count,
    avg(score) AS sentiment_mean,
    avg(is_neg) AS negative_pct
FROM sessions LEFT JOIN score_articles AS article
    ON article.ticker = sessions.ticker AND article.date > previous AND article.date <= sessions.date
GROUP BY ALL
