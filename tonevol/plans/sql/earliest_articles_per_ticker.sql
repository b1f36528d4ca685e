-- uses: news_articles
SELECT
    ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY published_at, page_id, item_no))::INT AS position,
    page_id,
    item_no,
    date,
    count(*) OVER (PARTITION BY ticker) AS available
FROM news_articles
WHERE date BETWEEN '2020-01-01' AND '2026-01-01'
QUALIFY position <= 5000
