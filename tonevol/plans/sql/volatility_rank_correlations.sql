-- uses: influence_pairs
WITH ranked AS (
    SELECT
        *,
        (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS x_rank,
        (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS y_rank
    FROM influence_pairs
    WINDOW pair AS (PARTITION BY driver, target, x IS NULL)
)
SELECT
    driver,
    target,
    count(x) AS n,
    nullif(corr(x, y), 'nan') AS r,
    nullif(corr(x_rank, y_rank) FILTER (x IS NOT NULL), 'nan') AS rho
FROM ranked
GROUP BY ALL
