-- uses: page_results, news_articles
WITH fetched AS (
    SELECT
        ticker,
        count(*) AS pages,
        count(*) - count(results) AS bad_pages,
        count(results) - count(DISTINCT body) FILTER (results IS NOT NULL) AS repeated_pages,
        coalesce(sum(len(results)), 0)::BIGINT AS articles_listed
    FROM page_results
    GROUP BY ticker
),
kept AS (
    SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date
    FROM news_articles
    GROUP BY ticker
)
SELECT
    fetched.*,
    coalesce(n, 0) AS articles_kept,
    articles_listed - articles_kept AS articles_dropped,
    first_date,
    last_date
FROM fetched LEFT JOIN kept USING (ticker)
