-- uses: dated_posts
WITH feeds AS (
    SELECT 'posts' AS feed, 1 AS priority, count(*) AS total_rows FROM posts
    UNION ALL
    SELECT 'post_archive', 2, count(*) FROM post_archive
),
sized AS (
    SELECT
        feed,
        priority,
        total_rows,
        count(date) AS dated_rows,
        count(date) FILTER (date >= '2020-01-01' AND date < '2026-01-01') AS period_rows,
        period_rows >= 100 AS usable
    FROM feeds LEFT JOIN dated_posts USING (feed)
    GROUP BY feed, priority, total_rows
)
SELECT *, usable AND priority = (SELECT min(priority) FROM sized WHERE usable) AS chosen FROM sized
