-- uses: build_panel
WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM build_panel),
names AS (SELECT json_keys(to_json(nulls)) AS listed FROM nulls)
SELECT
    column_name,
    list_position((FROM names), column_name)::INT AS position,
    missing_n,
    100 * missing_n / (SELECT count(*) FROM build_panel) AS missing_pct,
    (SELECT count(*) FROM build_panel) AS n_rows,
    (SELECT count(DISTINCT ticker) FROM build_panel) AS n_tickers
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE missing_n)
WHERE missing_n > 0
