-- uses: calendar, score_posts, select_post_source
WITH choice AS (SELECT feed FROM select_post_source WHERE chosen),
counted AS (SELECT * FROM score_posts SEMI JOIN choice USING (feed) WHERE date < '2026-01-01'),
days AS (
    SELECT
        date, avg(score) AS tone, stddev_samp(score) AS spread,
        avg(is_pos) AS pos, avg(is_neg) AS neg, count(score) AS n
    FROM calendar LEFT JOIN counted USING (date)
    GROUP BY date
)
SELECT
    date,
    last_value(tone IGNORE NULLS) OVER so_far AS twitter_sentiment_mean,
    last_value(spread IGNORE NULLS) OVER so_far AS twitter_sentiment_std,
    last_value(pos IGNORE NULLS) OVER so_far AS twitter_positive_pct,
    last_value(neg IGNORE NULLS) OVER so_far AS twitter_negative_pct,
    if(EXISTS (FROM choice), n, NULL) AS twitter_tweet_count,
    coalesce((FROM choice), 'none') AS twitter_source
FROM days
WINDOW so_far AS (ORDER BY date)
