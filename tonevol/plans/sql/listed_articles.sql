-- uses: page_results
SELECT page_id, ticker, generate_subscripts(results, 1)::INT - 1 AS item_no, unnest(results) AS item
FROM page_results
