-- uses: key_values
WITH judged AS (
    SELECT
        date,
        variable,
        value,
        value NOT BETWEEN round(q1 - 3 * (q3 - q1), 9) AND round(q3 + 3 * (q3 - q1), 9)
            AND value NOT BETWEEN q1 AND q3 AS is_outlier,
        avg(is_outlier::INT) OVER (PARTITION BY variable) AS usual_rate
    FROM key_values
    WHERE value IS NOT NULL
),
tagged AS (
    SELECT
        judged.*,
        coalesce(period_name, 'outside') AS period,
        quantile_cont(value, 0.25) OVER own AS q1,
        quantile_cont(value, 0.75) OVER own AS q3,
        value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9)
            OR value BETWEEN q1 AND q3 AS inside
    FROM judged LEFT JOIN crisis_periods ON date BETWEEN start_date AND end_date
    WINDOW own AS (PARTITION BY period_name, variable)
)
SELECT
    period AS period_name,
    variable,
    count(*) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS minimum,
    q1,
    quantile_cont(value, 0.5) AS median,
    q3,
    max(value) AS maximum,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_beyond,
    count(*) FILTER (is_outlier) AS outlier_n,
    100 * outlier_n / n AS outlier_pct,
    outlier_n / n / nullif(usual_rate, 0) AS outlier_lift
FROM tagged
GROUP BY period, variable, q1, q3, usual_rate
