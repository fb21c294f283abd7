-- uses: geojson_feed_scan
-- The complete features inside the study box.
SELECT geojson_feed_scan.*, fetched_at,
       make_timestamp(floor(time_ms / 1000)::BIGINT * 1000000) AS date_time,
       make_timestamp(floor(updated_ms / 1000)::BIGINT * 1000000) AS updated_datetime,
       (updated_ms, document_id, feature_no) AS arrival
FROM geojson_feed_scan JOIN feed_documents USING (document_id)
WHERE id IS NOT NULL AND time_ms IS NOT NULL AND updated_ms IS NOT NULL
  AND lat BETWEEN 17 AND 20 AND lon BETWEEN -69 AND -63.5
