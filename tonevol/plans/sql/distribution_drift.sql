-- uses: key_values
WITH counts AS (
    SELECT
        variable,
        (year(date) + age)::INT AS calendar_year,
        value + 0 AS value,
        count(*) FILTER (age = 1) AS earlier,
        count(*) FILTER (age = 0) AS later
    FROM (SELECT *, unnest([0, 1]) AS age FROM key_values WHERE value IS NOT NULL)
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        sum(earlier) OVER whole * sum(later) OVER whole AS pairs,
        abs(sum(earlier) OVER rising * sum(later) OVER whole - sum(later) OVER rising * sum(earlier) OVER whole) AS gap,
        coalesce(lead(value) OVER rising - value, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY variable, calendar_year), rising AS (PARTITION BY variable, calendar_year ORDER BY value)
)
SELECT
    variable,
    calendar_year,
    sum(earlier)::BIGINT AS n_earlier,
    sum(later)::BIGINT AS n,
    max(gap / pairs) AS ks,
    first(value ORDER BY gap DESC, value) AS ks_value,
    sum(gap / pairs * width) AS wasserstein,
    sum(value * later) / sum(later) - sum(value * earlier) / sum(earlier) AS mean_shift
FROM steps
WHERE pairs > 0
GROUP BY variable, calendar_year
