-- uses: feed_document_audit, geojson_feed_scan, page_cells, export_cells
WITH listed AS (
    SELECT 'catalog_pages' AS table_name, utc_time, lat FROM page_cells
    UNION ALL
    SELECT 'catalog_exports', utc_time, lat FROM export_cells
), problems AS (
    SELECT table_name,
           CASE WHEN try_cast(regexp_extract(utc_time, '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2})'
                                                       || '(\.\d+)?$', 1) AS TIMESTAMP) IS NULL
                THEN 'time_unusable'
                WHEN regexp_full_match(lat, '[-+]?(\d+\.?\d*|\.\d+)') IS NOT TRUE
                THEN 'lat_unusable' END AS problem
    FROM listed
    UNION ALL
    SELECT 'feed_documents', verdict FROM feed_document_audit WHERE feature_count IS NULL
    UNION ALL
    SELECT 'feed_documents',
           CASE WHEN id IS NULL THEN 'id_null' WHEN time_ms IS NULL THEN 'time_null'
                WHEN updated_ms IS NULL THEN 'updated_null' WHEN lat IS NULL THEN 'lat_null' END
    FROM geojson_feed_scan
)
SELECT table_name, problem, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM problems GROUP BY table_name, problem
QUALIFY problem IS NOT NULL
