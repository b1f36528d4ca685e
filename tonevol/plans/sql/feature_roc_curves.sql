-- uses: direction_features
WITH scores AS (
    UNPIVOT (SELECT vol_up, intraday_range, polygon_negative_pct FROM direction_features)
    ON intraday_range, polygon_negative_pct INTO NAME feature VALUE threshold
),
points AS (
    SELECT DISTINCT
        feature,
        dense_rank() OVER descending AS point_no,
        threshold,
        sum(1 - vol_up) OVER descending / sum(1 - vol_up) OVER whole AS fpr,
        sum(vol_up) OVER descending / sum(vol_up) OVER whole AS tpr
    FROM scores
    WINDOW whole AS (PARTITION BY feature), descending AS (PARTITION BY feature ORDER BY threshold DESC)
    QUALIFY min(vol_up) OVER whole < max(vol_up) OVER whole
)
SELECT * FROM points UNION SELECT feature, 0, NULL, 0, 0 FROM points
