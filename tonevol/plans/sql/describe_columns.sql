-- uses: clean_values
SELECT
    variable,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum
FROM clean_values
WHERE variable NOT IN ('intraday_range', 'treasury_yield', 'covid_trend', 'fear_greed_numeric')
GROUP BY variable
