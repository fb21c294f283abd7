WITH readable AS (
    SELECT document_id, CASE WHEN json_valid(body) THEN body -> '$.features[*]' END AS features
    FROM feed_documents WHERE http_status = 200
), listed AS (
    SELECT document_id, generate_subscripts(features, 1) AS feature_no, unnest(features) AS f
    FROM readable
)
SELECT document_id, feature_no::INTEGER AS feature_no, f ->> '$.id' AS id,
       (f ->> '$.properties.time')::BIGINT AS time_ms,
       (f ->> '$.properties.updated')::BIGINT AS updated_ms,
       f ->> '$.properties.title' AS title,
       (f ->> '$.properties.mag')::DOUBLE AS mag,
       f ->> '$.properties.magType' AS mag_type,
       (f ->> '$.geometry.coordinates[0]')::DOUBLE AS lon,
       (f ->> '$.geometry.coordinates[1]')::DOUBLE AS lat,
       (f ->> '$.geometry.coordinates[2]')::DOUBLE AS depth,
       f ->> '$.properties.sources' AS sources,
       f ->> '$.properties.url' AS url
FROM listed
