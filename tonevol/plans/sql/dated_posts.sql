-- The posts of both feeds that have a valid time, still with their ticker and time text.
-- uses: time_texts
WITH stacked AS (
    SELECT 'posts' AS feed, post_id, ticker, created_at, text, label AS label_word, NULL::INT AS label_code
    FROM posts
    UNION ALL
    SELECT 'post_archive', archive_id, NULL, created, body, NULL, sentiment FROM post_archive
)
SELECT stacked.*, instant::DATE AS date
FROM stacked JOIN time_texts ON time_texts.text = created_at
