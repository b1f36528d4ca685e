-- uses: calendar
WITH points AS (
    SELECT date, coronavirus FROM search_trends
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY chunk_year) = 1
)
SELECT
    date,
    coalesce(
        last_value(coronavirus IGNORE NULLS) OVER (ORDER BY date), if(EXISTS (FROM points), 0, NULL)
    )::DOUBLE AS covid_trend
FROM calendar LEFT JOIN points USING (date)
