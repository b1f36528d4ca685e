-- uses: calendar, score_articles
WITH days AS (
    SELECT date, avg(score) AS tone, avg(is_pos) AS pos, avg(is_neg) AS neg, count(score) AS n
    FROM calendar LEFT JOIN score_articles USING (date)
    GROUP BY date
)
SELECT
    date,
    last_value(tone IGNORE NULLS) OVER so_far AS polygon_sentiment_mean,
    last_value(pos IGNORE NULLS) OVER so_far AS polygon_positive_pct,
    last_value(neg IGNORE NULLS) OVER so_far AS polygon_negative_pct,
    if(EXISTS (FROM score_articles), n, NULL) AS polygon_article_count
FROM days
WINDOW so_far AS (ORDER BY date)
