WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY id) AS doc_length,
           count(*) OVER (PARTITION BY term) AS holders,
           count(DISTINCT id) OVER () AS docs,
           sum(count(*)) OVER () AS total_length
    FROM terms WHERE NOT is_item GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * doc_length * docs // total_length)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
