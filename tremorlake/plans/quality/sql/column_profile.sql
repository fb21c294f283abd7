WITH counted AS (
    SELECT 'feed_events' AS table_name, count(*) AS row_count,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
                    NULL, COLUMNS(*)))
    FROM feed_events
    UNION ALL BY NAME
    SELECT 'catalog_events' AS table_name, count(*) AS row_count,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
                    NULL, COLUMNS(*)))
    FROM catalog_events
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      ELSE 'timestamp_ntz' END AS data_type,
       row_count, non_null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE non_null_count)
JOIN information_schema.columns USING (table_name, column_name)
