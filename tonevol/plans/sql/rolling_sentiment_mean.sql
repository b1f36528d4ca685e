-- uses: clean_panel
SELECT
    ticker,
    date,
    polygon_sentiment_mean AS sentiment,
    avg(sentiment) OVER recent AS rolling_mean,
    (count(*) OVER recent)::INT AS n
FROM clean_panel
WHERE sentiment IS NOT NULL
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING)
