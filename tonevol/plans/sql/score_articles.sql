-- uses: news_articles, text_scores
SELECT
    page_id,
    item_no,
    ticker,
    date,
    coalesce(text_score, 0) AS score,
    (score > 0.2)::INT AS is_pos,
    (score < -0.2)::INT AS is_neg
FROM news_articles LEFT JOIN text_scores ON text = title || ' ' || description
