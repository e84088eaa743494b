-- The end of a text is the empty token. `held_out` is a table of the ids that are not learned from.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen,
           sum(seen) OVER () AS train_tokens,
           count(*) FILTER (seen > 0) OVER () AS distinct_tokens
    FROM tokens GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known, train_tokens,
       sum(log10((seen + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY doc_id, held_out, train_tokens
