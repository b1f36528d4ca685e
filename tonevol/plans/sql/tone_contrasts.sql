-- Contrasts of the means by tone group and regime, with Newey-West errors over 20 sessions.
-- uses: sentiment_days
WITH days AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS place,
        count(*) OVER cell AS size,
        vol_next - avg(vol_next) OVER cell AS residual,
        (sent_group = 'Negative (low)')::INT AS is_low,
        (sent_group = 'Positive (high)')::INT AS is_high
    FROM sentiment_days
    WINDOW cell AS (PARTITION BY ticker, sent_group, regime)
),
weighted AS (
    SELECT *, unnest([
        {contrast: 'low_minus_high_in_calm', cells: 2, weight: (is_low - is_high) * (1 - regime_dummy)},
        {contrast: 'low_minus_high_in_stress', cells: 2, weight: (is_low - is_high) * regime_dummy},
        {contrast: 'stress_minus_calm_after_low', cells: 2, weight: is_low * (2 * regime_dummy - 1)},
        {contrast: 'stress_minus_calm_after_high', cells: 2, weight: is_high * (2 * regime_dummy - 1)},
        {contrast: 'amplification', cells: 4, weight: (is_low - is_high) * (2 * regime_dummy - 1)}
    ], recursive := true)
    FROM days
),
influences AS (
    SELECT ticker, contrast, place, weight * residual / size AS influence FROM weighted WHERE weight <> 0
),
variances AS (
    SELECT one.ticker, one.contrast, sum(one.influence * other.influence * (1 - abs(apart) / 21)) AS v
    FROM (SELECT *, unnest(range(-20, 21)) AS apart FROM influences) AS one
    JOIN influences AS other
        ON other.ticker = one.ticker AND other.contrast = one.contrast AND other.place = one.place + apart
    GROUP BY ALL
),
sums AS (
    SELECT
        ticker,
        contrast,
        count(*) FILTER (weight <> 0) AS n,
        count(DISTINCT (sent_group, regime)) FILTER (weight <> 0) = cells AS is_whole,
        min(size) FILTER (weight <> 0) AS smallest,
        sum(weight * vol_next / size) AS total,
        sum(pow(weight * residual, 2) / size / nullif(size - 1, 0)) AS naive_v
    FROM weighted
    GROUP BY ticker, contrast, cells
)
SELECT
    ticker,
    contrast,
    n,
    if(is_whole, total, NULL) AS estimate,
    if(is_whole AND smallest > 1, sqrt(naive_v), NULL) AS naive_error,
    if(is_whole AND smallest > 1, sqrt(greatest(v, 0)), NULL) AS error
FROM sums LEFT JOIN variances USING (ticker, contrast)
