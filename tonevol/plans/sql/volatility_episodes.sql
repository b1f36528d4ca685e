-- uses: clean_panel
WITH sessions AS (
    SELECT
        ticker,
        date,
        volatility_21d AS value,
        quantile_cont(value, 0.25) OVER own AS q1,
        quantile_cont(value, 0.5) OVER own AS median,
        quantile_cont(value, 0.75) OVER own AS q3,
        max(date) OVER own AS latest,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS session
    FROM clean_panel
    WINDOW own AS (PARTITION BY ticker)
),
raised AS (
    SELECT *, session - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM sessions
    WHERE value > q3
)
SELECT
    ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY max(value) DESC, min(date))::INT AS position,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS sessions,
    count(*) FILTER (value > round(q3 + 1.5 * (q3 - q1), 9)) AS n_beyond,
    first(date ORDER BY value DESC, date) AS peak_date,
    max(value) AS peak,
    peak / nullif(median, 0) AS peak_to_median,
    last_date = latest AS ongoing
FROM raised
GROUP BY ticker, run, median, latest
HAVING n_beyond > 0
