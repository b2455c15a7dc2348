-- The result of benchmark_matches, stated for DuckDB: every item is scored against every document.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), counted AS (
    SELECT kind, id, translate(found, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf
    FROM (SELECT kind, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE kind = 'document'
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings
), scored AS (
    SELECT item.id AS item_id, doc_id,
           sum(item.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * length * documents // terms))))::BIGINT AS score
    FROM counted AS item JOIN postings USING (term), corpus
    WHERE item.kind = 'item'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
