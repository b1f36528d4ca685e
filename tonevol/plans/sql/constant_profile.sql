-- uses: finite_panel
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        row_id, date, ticker, open, high, low, close, volume,
        fear_greed_label, twitter_source, missing_flags
    ))::DOUBLE
    FROM finite_panel
),
counts AS (
    SELECT column_name, value, count(value) AS n
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    count(value) AS distinct_n,
    first(value ORDER BY n DESC, value) AS mode_value,
    max(n) AS mode_n,
    100 * mode_n / (SELECT count(*) FROM numbers) AS mode_pct
FROM counts
GROUP BY column_name
