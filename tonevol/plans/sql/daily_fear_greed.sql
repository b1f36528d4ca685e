WITH parsed AS (
    SELECT payload_id, if(json_valid(body), body, NULL) -> 'data' AS found FROM fear_greed_payloads
),
entries AS (
    SELECT payload_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS entry
    FROM (SELECT payload_id, if(json_type(found) = 'ARRAY', found, NULL)::JSON[] AS listed FROM parsed)
),
readings AS (
    SELECT
        payload_id,
        place,
        try(make_timestamp((entry ->> 'timestamp')::BIGINT * 1000000)::DATE) AS date,
        try_cast(entry ->> 'value' AS INT) AS level,
        lower(entry ->> 'value_classification') AS label
    FROM entries
    WHERE regexp_full_match(entry ->> 'timestamp', ' *[+-]?\d+ *')
        AND regexp_full_match(entry ->> 'value', ' *[+-]?\d+ *')
)
SELECT
    date,
    level AS fear_greed_value,
    label AS fear_greed_label,
    CASE
        WHEN level <= 25 THEN -1 WHEN level <= 45 THEN -0.5 WHEN level <= 55 THEN 0
        WHEN level <= 75 THEN 0.5 ELSE 1
    END::DOUBLE AS fear_greed_numeric
FROM readings
WHERE label IS NOT NULL AND date >= '2020-01-01' AND date < '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY date ORDER BY payload_id, place) = 1
