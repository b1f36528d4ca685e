-- uses: crisis_recovery
WITH exits AS (
    SELECT
        period_name,
        sessions,
        count(*) AS at_risk,
        count(*) FILTER (sessions_raised = sessions AND status = 'recovered') AS recovered,
        count(*) FILTER (sessions_raised = sessions AND status = 'still raised') AS censored
    FROM (SELECT DISTINCT period_name, sessions_raised AS sessions FROM crisis_recovery)
    JOIN crisis_recovery USING (period_name)
    WHERE sessions_raised >= sessions
    GROUP BY ALL
)
SELECT
    *,
    product(1 - recovered / at_risk) OVER until_now AS share_raised,
    CASE WHEN recovered < at_risk
        THEN share_raised * sqrt(sum(recovered / at_risk / nullif(at_risk - recovered, 0)) OVER until_now)
    END AS error
FROM exits
WINDOW until_now AS (PARTITION BY period_name ORDER BY sessions)
