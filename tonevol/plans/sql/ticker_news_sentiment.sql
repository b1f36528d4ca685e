-- uses: calendar, ticker_news_days
WITH observed AS (SELECT * FROM ticker_news_days SEMI JOIN calendar USING (date)),
starts AS (SELECT ticker, min(date) AS first_date FROM observed GROUP BY ticker),
days AS (SELECT ticker, date FROM starts JOIN calendar ON date >= first_date)
SELECT
    days.*,
    if(days.date = observed.date, n, 0) AS article_count,
    sentiment_mean,
    positive_pct,
    negative_pct,
    (days.date - observed.date)::INT AS age_days
FROM days ASOF JOIN observed ON days.ticker = observed.ticker AND days.date >= observed.date
