-- uses: clean_panel
WITH sessions AS (
    SELECT
        ticker,
        date,
        polygon_sentiment_mean AS tone,
        lead(parkinson_vol) OVER (PARTITION BY ticker ORDER BY date) AS vol_next
    FROM clean_panel
),
days AS (
    SELECT
        ticker,
        vol_next,
        row_number() OVER (own ORDER BY date) AS place,
        tone - first(tone) OVER (own ORDER BY date) AS change,
        100 * count(vol_next) OVER (own ORDER BY date) <= 80 * count(vol_next) OVER own AS is_early
    FROM sessions
    WHERE tone IS NOT NULL
    WINDOW own AS (PARTITION BY ticker)
),
weighted AS (
    SELECT
        today.* EXCLUDE (change),
        past.change,
        today.place - past.place AS rows_back,
        if(smoother = 'rolling', (rows_back < span)::INT, pow((span - 1) / (span + 1), rows_back)) AS weight
    FROM (
        SELECT *, unnest(if(span = 1, ['rolling'], ['rolling', 'exponential'])) AS smoother
        FROM (SELECT *, unnest([1, 3, 7, 14, 21, 63]) AS span FROM days)
    ) AS today
    JOIN days AS past ON past.ticker = today.ticker AND past.place <= today.place
),
means AS (
    SELECT ticker, place, vol_next, is_early, smoother, span, sum(weight * change) / sum(weight) AS smoothed
    FROM weighted
    GROUP BY ALL
),
screened AS (
    SELECT
        ticker,
        smoother,
        span,
        count(vol_next) FILTER (is_early) AS n_early,
        nullif(corr(smoothed, vol_next) FILTER (is_early), 'nan') AS r_early,
        count(vol_next) FILTER (NOT is_early) AS n_late,
        nullif(corr(smoothed, vol_next) FILTER (NOT is_early), 'nan') AS r_late
    FROM means
    GROUP BY ALL
)
SELECT *, r_early IS NOT NULL AND row_number() OVER strongest = 1 AS is_chosen
FROM screened
WINDOW strongest AS (PARTITION BY ticker ORDER BY round(abs(r_early), 9) DESC, span, smoother <> 'rolling')
