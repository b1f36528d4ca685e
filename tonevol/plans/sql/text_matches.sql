-- Every lexicon word in the distinct texts of the feeds, with its value there.
-- uses: news_articles, dated_posts
WITH texts AS (
    SELECT title || ' ' || description AS text FROM news_articles UNION SELECT text FROM dated_posts
),
split AS (
    SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT text, regexp_extract_all(text, '[^\t-\r\x{85}\pZ]+') AS pieces FROM texts)
),
tokens AS (
    SELECT
        text,
        place,
        regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        if(length(core) < 3, piece, core) AS written,
        lower(written) AS token,
        regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS in_capitals
    FROM split
),
context AS (
    SELECT
        *,
        in_capitals AND bool_or(NOT in_capitals) OVER (PARTITION BY text) AS stands_out,
        min(place) FILTER (token = 'but') OVER (PARTITION BY text) AS contrast,
        lag(kind, 1) OVER reading AS back_1,
        lag(kind, 2) OVER reading AS back_2,
        lag(kind, 3) OVER reading AS back_3
    FROM tokens LEFT JOIN modifier_words USING (token)
    WINDOW reading AS (PARTITION BY text ORDER BY place)
),
matches AS (
    SELECT
        text,
        token,
        valence + if(stands_out, 0.733 * sign(valence), 0) AS v0,
        CASE back_1
            WHEN 'booster' THEN v0 + 0.293 * sign(v0)
            WHEN 'dampener' THEN v0 - 0.293 * sign(v0)
            WHEN 'negator' THEN v0 * -0.74 ELSE v0
        END AS v1,
        CASE back_2
            WHEN 'booster' THEN v1 + 0.293 * 0.95 * sign(v1)
            WHEN 'dampener' THEN v1 - 0.293 * 0.95 * sign(v1)
            WHEN 'negator' THEN v1 * -0.74 ELSE v1
        END AS v2,
        CASE back_3
            WHEN 'booster' THEN v2 + 0.293 * 0.9 * sign(v2)
            WHEN 'dampener' THEN v2 - 0.293 * 0.9 * sign(v2)
            WHEN 'negator' THEN v2 * -0.74 ELSE v2
        END * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS v3
    FROM context JOIN lexicon USING (token)
)
SELECT text, token, v3 AS value FROM matches
