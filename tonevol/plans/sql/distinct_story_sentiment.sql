-- uses: news_articles, score_articles
WITH listings AS (
    SELECT
        date,
        score,
        article_id IS NULL
            OR row_number() OVER (PARTITION BY date, article_id ORDER BY page_id, item_no) = 1 AS is_story
    FROM news_articles JOIN score_articles USING (page_id, item_no, date)
)
SELECT
    date,
    count(*) AS listing_count,
    avg(score) AS listing_mean,
    count(*) FILTER (is_story) AS story_count,
    avg(score) FILTER (is_story) AS story_mean
FROM listings
GROUP BY date
