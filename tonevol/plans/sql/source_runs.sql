-- Each ticker's runs of sessions on which a source has one value, or none.
-- uses: finite_panel
WITH readings AS (
    SELECT ticker, date, column_name, first(value ORDER BY value IS NULL, row_id) + 0 AS value
    FROM (
        SELECT
            ticker, date, row_id, news_sentiment_mean, twitter_sentiment_mean, polygon_sentiment_mean,
            fear_greed_value::DOUBLE AS fear_greed_value, vix
        FROM finite_panel
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ticker, date, row_id))))
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker, column_name ORDER BY date)
        - row_number() OVER (PARTITION BY ticker, column_name, value ORDER BY date) AS run,
        min(date) OVER (PARTITION BY ticker) AS earliest,
        max(date) OVER (PARTITION BY ticker) AS latest
    FROM readings
)
SELECT
    ticker,
    column_name,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS sessions,
    value,
    first_date = earliest AS opens,
    last_date = latest AS closes
FROM numbered
GROUP BY ticker, column_name, value, run, earliest, latest
