-- uses: rated_posts
WITH cells AS (
    SELECT
        feed,
        CASE by_label WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' ELSE 'negative' END AS label_class,
        CASE WHEN by_text > 0.2 THEN 'positive' WHEN by_text < -0.2 THEN 'negative' ELSE 'neutral' END
            AS text_class,
        count(*) AS n,
        avg(by_text) AS mean_text_score
    FROM rated_posts
    WHERE by_label IS NOT NULL
    GROUP BY ALL
)
SELECT
    feed, label_class, text_class, n,
    n / sum(n) OVER (PARTITION BY feed, label_class) AS share,
    mean_text_score
FROM cells
