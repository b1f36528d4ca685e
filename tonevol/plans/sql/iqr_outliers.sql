-- uses: key_values
WITH fenced AS (
    SELECT *, round(q1 - 3 * (q3 - q1), 9) AS lower_fence, round(q3 + 3 * (q3 - q1), 9) AS upper_fence
    FROM key_values
)
SELECT
    variable, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_n,
    100 * outlier_n / count(*) AS outlier_pct
FROM fenced
GROUP BY variable, q1, q3, lower_fence, upper_fence
