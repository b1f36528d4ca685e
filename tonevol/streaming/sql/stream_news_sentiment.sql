-- uses: score_articles
SELECT
    date,
    count(*) AS article_count,
    avg(score) AS sentiment_mean,
    avg(is_pos) AS positive_pct,
    avg(is_neg) AS negative_pct
FROM score_articles
GROUP BY date
