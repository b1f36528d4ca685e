-- uses: key_values
SELECT
    ticker,
    date,
    variable,
    value,
    if(value > median, 'high', 'low') AS side,
    greatest(q1 - value, value - q3) / nullif(q3 - q1, 0) AS distance,
    value NOT BETWEEN round(q1 - 3 * (q3 - q1), 9) AND round(q3 + 3 * (q3 - q1), 9) AS is_extreme
FROM key_values
WHERE value NOT BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9)
    AND value NOT BETWEEN q1 AND q3
