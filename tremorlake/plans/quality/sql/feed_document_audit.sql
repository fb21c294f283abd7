WITH parsed AS (
    SELECT document_id, http_status,
           CASE WHEN http_status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN body END END AS readable
    FROM feed_documents
), counted AS (
    SELECT *, (readable ->> '$.metadata.count')::BIGINT AS declared_count,
           json_array_length(readable, '$.features')::BIGINT AS feature_count
    FROM parsed
)
SELECT document_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN readable IS NULL THEN 'unreadable'
            WHEN declared_count IS DISTINCT FROM feature_count THEN 'count_mismatch'
            WHEN feature_count = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       declared_count, feature_count
FROM counted
