-- uses: key_values
WITH fenced AS (
    SELECT *, value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM key_values
    WHERE value IS NOT NULL
)
SELECT
    variable, count(*) AS n, q1, median, q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_beyond
FROM fenced
GROUP BY ALL
