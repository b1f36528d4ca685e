-- Dated posts with the score of their label, that of their text, and the one that counts.
-- uses: dated_posts, text_scores
SELECT
    dated_posts.*,
    CASE
        WHEN label_word IN ('positive', 'Positive', 'POSITIVE') OR label_code = 2 THEN 1
        WHEN label_word IN ('neutral', 'Neutral', 'NEUTRAL') OR label_code = 1 THEN 0
        WHEN label_word IN ('negative', 'Negative', 'NEGATIVE') OR label_code = 0 THEN -1
    END::DOUBLE AS by_label,
    coalesce(text_score, 0) AS by_text,
    coalesce(by_label, by_text) AS score,
    (score > 0.2)::INT AS is_pos,
    (score < -0.2)::INT AS is_neg
FROM dated_posts LEFT JOIN text_scores USING (text)
