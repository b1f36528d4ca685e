-- The score of every distinct text of the feeds that contains a lexicon word.
-- uses: text_matches
WITH sums AS (
    SELECT
        text,
        round(sum(value), 9) AS total,
        length(text) - length(replace(text, '!', '')) AS exclamations,
        length(text) - length(replace(text, '?', '')) AS questions,
        total + sign(total) * (
            0.292 * least(exclamations, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        ) AS s
    FROM text_matches
    GROUP BY text
)
SELECT text, round(s / sqrt(s * s + 15), 4) AS text_score FROM sums
