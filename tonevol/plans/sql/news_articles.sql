-- uses: listed_articles, time_texts
SELECT
    page_id,
    item_no,
    ticker,
    nullif(item ->> 'id', '') AS article_id,
    instant AS published_at,
    instant::DATE AS date,
    coalesce(item ->> 'title', '') AS title,
    coalesce(item ->> 'description', '') AS description
FROM listed_articles JOIN time_texts ON text = (item ->> 'published_utc')
