-- uses: finite_panel
WITH filled AS (
    SELECT * REPLACE (
        last_value(vix IGNORE NULLS) OVER so_far AS vix,
        last_value(treasury_yield IGNORE NULLS) OVER so_far AS treasury_yield,
        last_value(covid_trend IGNORE NULLS) OVER so_far AS covid_trend,
        last_value(fear_greed_value IGNORE NULLS) OVER so_far AS fear_greed_value,
        last_value(fear_greed_numeric IGNORE NULLS) OVER so_far AS fear_greed_numeric,
        last_value(polygon_sentiment_mean IGNORE NULLS) OVER so_far AS polygon_sentiment_mean,
        last_value(polygon_positive_pct IGNORE NULLS) OVER so_far AS polygon_positive_pct,
        last_value(polygon_negative_pct IGNORE NULLS) OVER so_far AS polygon_negative_pct,
        last_value(news_sentiment_mean IGNORE NULLS) OVER so_far AS news_sentiment_mean,
        last_value(news_positive_pct IGNORE NULLS) OVER so_far AS news_positive_pct,
        last_value(news_negative_pct IGNORE NULLS) OVER so_far AS news_negative_pct
    )
    FROM finite_panel
    WINDOW so_far AS (PARTITION BY ticker ORDER BY date, row_id)
),
parsed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(open, '^ *[-+.eE0-9]+ *$') AS DOUBLE) AS open,
        try_cast(regexp_extract(high, '^ *[-+.eE0-9]+ *$') AS DOUBLE) AS high,
        try_cast(regexp_extract(low, '^ *[-+.eE0-9]+ *$') AS DOUBLE) AS low,
        try_cast(regexp_extract(close, '^ *[-+.eE0-9]+ *$') AS DOUBLE) AS close,
        try_cast(regexp_extract(volume, '^ *[-+.eE0-9]+ *$') AS DOUBLE) AS volume
    )
    FROM filled
)
SELECT * EXCLUDE (row_id) REPLACE (
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(volume), volume, NULL) AS volume
)
FROM parsed
WHERE volatility_21d IS NOT NULL AND parkinson_vol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id) = 1
