-- uses: clean_panel
WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM clean_panel
),
wanted AS (
    SELECT ticker, place, polygon_sentiment_mean AS tone, unnest(range(-10, 11))::INT AS session_offset
    FROM sessions
)
SELECT
    wanted.ticker,
    session_offset,
    count(tone + parkinson_vol) AS n,
    nullif(corr(tone, parkinson_vol), 'nan') AS r
FROM wanted
LEFT JOIN sessions ON sessions.ticker = wanted.ticker AND sessions.place = wanted.place + session_offset
GROUP BY ALL
