-- Each document's log10 probability under a smoothed unigram model of the documents that are not held out.
-- It needs a function crc32(text). The empty token is the end of a document.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id,
               crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10(coalesce(c, 0) + 0.1::DOUBLE))
           - count(*) * log10((SELECT coalesce(sum(c), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts)) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
