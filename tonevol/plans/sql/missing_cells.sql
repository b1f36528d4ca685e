-- One row per delivered cell, saying whether it is null or NaN.
UNPIVOT (
    SELECT
        ticker AS owner,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') AS "\0"
    FROM saved_panel
) ON COLUMNS(* EXCLUDE (owner)) INTO NAME column_name VALUE is_missing
