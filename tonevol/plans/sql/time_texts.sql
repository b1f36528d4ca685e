-- Every valid time text of the feeds, with the UTC instant that it names.
-- uses: listed_articles
WITH texts AS (
    SELECT item ->> 'published_utc' AS text FROM listed_articles
    UNION SELECT created_at FROM posts
    UNION SELECT created FROM post_archive
),
parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM texts
)
SELECT
    text,
    try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) - to_minutes(
        if(part.sign = '-', -1, 1)
        * coalesce(60 * try_cast(part.hours AS INT) + try_cast(part.minutes AS INT), 0)
    ) AS instant
FROM parts
WHERE instant IS NOT NULL
