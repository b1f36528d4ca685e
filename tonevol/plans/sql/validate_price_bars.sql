WITH checked AS (
    SELECT
        ticker,
        date,
        CASE
            WHEN bar_id > min(bar_id) OVER (PARTITION BY ticker, date) THEN 'repeated'
            WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
                OR volume IS NULL THEN 'incomplete'
            WHEN low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0
                THEN 'sound'
            ELSE 'impossible'
        END AS status
    FROM price_bars
),
tickers AS (
    SELECT
        ticker,
        count(*) AS n_bars,
        count(*) FILTER (status = 'repeated') AS n_repeated,
        count(*) FILTER (status = 'incomplete') AS n_incomplete,
        count(*) FILTER (status = 'impossible') AS n_impossible,
        count(*) FILTER (status = 'sound') AS n_sound,
        min(date) AS first_date,
        max(date) AS last_date
    FROM checked
    GROUP BY ticker
),
sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session FROM checked WHERE ticker = 'SPY' GROUP BY date
),
missed AS (
    SELECT ticker, session - row_number() OVER (PARTITION BY ticker ORDER BY session) AS run
    FROM tickers
    JOIN sessions ON date BETWEEN first_date AND last_date
    ANTI JOIN (FROM checked WHERE status = 'sound') USING (ticker, date)
),
gaps AS (
    SELECT ticker, count(*) AS length FROM missed GROUP BY ticker, run
)
SELECT
    tickers.*,
    coalesce(sum(length), 0)::BIGINT AS missing_sessions,
    coalesce(max(length), 0) AS longest_gap
FROM tickers LEFT JOIN gaps USING (ticker)
GROUP BY ALL
