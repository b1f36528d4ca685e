-- News tone on the days on which a ticker has articles.
-- uses: score_articles
SELECT
    ticker, date, count(*) AS n, sum(is_neg)::BIGINT AS negatives,
    avg(score) AS sentiment_mean, avg(is_pos) AS positive_pct, avg(is_neg) AS negative_pct
FROM score_articles
GROUP BY ticker, date
