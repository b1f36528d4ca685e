"""Reference DuckDB queries that define the expected output of some corpus jobs. Not intended to scale."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, 1 AS repeated FROM windows WHERE width = 20
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), judged AS (
    SELECT doc_id, place, word,
        count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

URL_FILTER = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), records AS (
    SELECT *,
        CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
"""

LINE_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts
), keyed AS (
    SELECT *,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *,
        length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

FILL_IN_MIDDLE_ROUND_TRIP = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
        [('0x' || substr(sha256('7:' || doc_id), digit, 8))::BIGINT FOR digit IN [1, 9, 17, 25]] AS draws
    FROM documents
), parts AS (
    SELECT doc_id, whole, len(lines) AS n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle) ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""
