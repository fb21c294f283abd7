SELECT 'feed' AS catalog_name, * FROM feed_events
UNION ALL BY NAME
SELECT 'local' AS catalog_name, * FROM catalog_events
