-- uses: price_features, ticker_news_days
WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM price_features
),
news_events AS (
    SELECT ticker, place, if(sentiment_mean > 0, 'positive', 'negative') AS event_type
    FROM sessions JOIN ticker_news_days USING (ticker, date)
    WHERE abs(round(sentiment_mean, 9)) > 0.2
)
SELECT
    event_type,
    (sessions.place - news_events.place)::INT AS session_offset,
    count(*) AS n,
    avg(returns) AS mean_return,
    avg(abs(returns)) AS mean_abs_return,
    avg(intraday_range) AS mean_range
FROM news_events JOIN sessions USING (ticker)
WHERE abs(session_offset) <= 5
GROUP BY ALL
