-- uses: missing_cells
SELECT
    column_name,
    count(*) FILTER (is_missing) AS missing_n,
    100 * missing_n / count(*) AS missing_pct,
    CASE WHEN missing_pct > 50 THEN 'high' WHEN missing_pct > 5 THEN 'medium' ELSE 'low' END AS severity,
    (row_number() OVER (ORDER BY missing_n DESC, column_name))::INT AS position
FROM missing_cells
GROUP BY column_name
HAVING missing_n > 0
