-- Each document's token counts and its score under the smoothed unigram model, given the ids of
-- the table "held_out_ids". A space stands for the end token, as no word can be one.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (kinds + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
