-- uses: dated_posts
SELECT feed, post_id, date, text, label_word, label_code FROM dated_posts
