-- uses: rated_posts
SELECT feed, post_id, date, score, if(by_label IS NULL, 'text', 'label') AS scored_by, is_pos, is_neg
FROM rated_posts
