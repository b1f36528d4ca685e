-- The AUC follows from the rising rows' rank sum, with tied rows sharing their mean rank.
-- uses: direction_features
WITH marked AS (
    SELECT
        * EXCLUDE (ticker, date),
        if(vix > median(vix) OVER (PARTITION BY split), 'High VIX (Stress)', 'Low VIX (Calm)') AS regime
    FROM direction_features
),
scores AS (
    UNPIVOT (FROM marked UNION ALL SELECT * REPLACE ('all' AS regime) FROM marked)
    ON COLUMNS(* EXCLUDE (split, regime, vol_up)) INTO NAME feature VALUE value
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank
    FROM scores
    WINDOW ascending AS (PARTITION BY split, regime, feature ORDER BY value)
)
SELECT
    split, regime, feature,
    count(*) AS n,
    sum(vol_up)::BIGINT AS n_up,
    (sum(midrank * vol_up) - n_up * (n_up + 1) / 2) / nullif(n_up * (n - n_up), 0) AS auc
FROM ranked
GROUP BY split, regime, feature
HAVING n >= 20
