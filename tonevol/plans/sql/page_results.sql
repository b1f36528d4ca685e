-- Each news page with its array of articles, which is null for a bad page.
WITH parsed AS (SELECT *, if(json_valid(body), body, NULL) -> 'results' AS found FROM news_pages)
SELECT page_id, ticker, body, if(json_type(found) = 'ARRAY', found, NULL)::JSON[] AS results
FROM parsed
