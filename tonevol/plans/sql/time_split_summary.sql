-- uses: direction_features
SELECT
    name AS split,
    count(date) AS n,
    min(date) AS first_date,
    max(date) AS last_date,
    avg(vol_up) AS up_share,
    greatest(up_share, 1 - up_share) AS majority_accuracy
FROM (VALUES ('train'), ('test'), ('all')) AS sets (name)
LEFT JOIN direction_features ON name IN (direction_features.split, 'all')
GROUP BY name
