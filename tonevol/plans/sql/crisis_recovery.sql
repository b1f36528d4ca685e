-- uses: clean_panel
WITH peaks AS (
    SELECT
        ticker,
        period_name,
        start_date,
        first(date ORDER BY volatility_21d DESC, date) AS peak_date,
        max(volatility_21d) AS peak
    FROM clean_panel JOIN crisis_periods ON date BETWEEN start_date AND end_date
    GROUP BY ALL
),
histories AS (
    SELECT
        peaks.*,
        coalesce(list(volatility_21d ORDER BY date DESC) FILTER (date < start_date), [])[:63] AS earlier,
        coalesce(list(volatility_21d ORDER BY date) FILTER (date > peak_date), []) AS later,
        list(date ORDER BY date) FILTER (date > peak_date) AS later_dates
    FROM peaks JOIN clean_panel USING (ticker)
    GROUP BY ALL
),
levels AS (SELECT *, round(list_avg(earlier), 9) AS baseline FROM histories),
returns AS (
    SELECT
        *,
        list_position([value <= (baseline + peak) / 2 AND peak > baseline FOR value IN later], true) AS half_life,
        list_position([value <= baseline AND peak > baseline FOR value IN later], true) AS back_after
    FROM levels
)
SELECT
    ticker,
    period_name,
    len(earlier)::INT AS n_before,
    baseline,
    peak_date,
    peak,
    peak / nullif(baseline, 0) AS peak_to_baseline,
    half_life,
    later_dates[back_after] AS recovery_date,
    CASE WHEN peak > baseline THEN coalesce(back_after, len(later))::INT END AS sessions_raised,
    CASE
        WHEN baseline IS NULL THEN 'no baseline'
        WHEN peak <= baseline THEN 'unaffected'
        WHEN back_after IS NULL THEN 'still raised'
        ELSE 'recovered'
    END AS status
FROM returns
