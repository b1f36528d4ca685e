-- uses: sentiment_days
WITH ranges AS (
    SELECT
        ticker,
        sent_group,
        stddev_samp(vol_next) * pow(count(*), -0.2) AS bandwidth,
        min(vol_next) - 3 * bandwidth AS lo,
        max(vol_next) + 3 * bandwidth AS hi
    FROM sentiment_days
    GROUP BY ticker, sent_group
    HAVING count(*) > 5 AND min(vol_next) < max(vol_next)
),
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ranges)
),
estimates AS (
    SELECT
        ticker, sent_group, point_no, x,
        avg(exp(-pow((x - vol_next) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
        bandwidth
    FROM grid JOIN sentiment_days USING (ticker, sent_group)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM estimates
