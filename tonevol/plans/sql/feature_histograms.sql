-- uses: key_values
WITH ranges AS (
    SELECT
        variable,
        median,
        avg(value) AS mean,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM key_values
    WHERE value IS NOT NULL
    GROUP BY variable, median
),
placed AS (
    SELECT variable, least(floor((60 * (value - lo)) / (hi - lo)), 59)::INT AS bin_no, value
    FROM key_values JOIN ranges USING (variable)
),
bins AS (SELECT *, unnest(range(60))::INT AS bin_no FROM ranges)
SELECT
    variable,
    bin_no,
    lo + bin_no * (hi - lo) / 60 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 60 AS bin_high,
    count(value) AS n,
    mean,
    median
FROM bins LEFT JOIN placed USING (variable, bin_no)
GROUP BY ALL
