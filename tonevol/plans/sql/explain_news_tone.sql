-- uses: news_articles, text_matches, text_scores
WITH listings AS (
    SELECT
        date,
        title || ' ' || description AS text,
        row_number() OVER () AS listing,
        count(*) OVER (PARTITION BY date) AS articles
    FROM news_articles
),
shares AS (
    SELECT text, token, if(text_score = 0, 0, text_score * value / sum(value) OVER whole) AS share
    FROM text_matches JOIN text_scores USING (text)
    WINDOW whole AS (PARTITION BY text)
)
SELECT
    date,
    token,
    count(*) AS n_matches,
    count(DISTINCT listing) AS n_articles,
    sum(share) / articles AS contribution
FROM listings JOIN shares USING (text)
GROUP BY date, token, articles
