-- uses: record_events
WITH checked AS (
    SELECT record_id, id, updated_ms,
           [rule FOR rule IN [
               if(id IS NULL, 'id_null', NULL), if(time_ms IS NULL, 'time_null', NULL),
               if(updated_ms IS NULL, 'updated_null', NULL), if(lat IS NULL, 'lat_null', NULL),
               if(length(id) > 45, 'id_long', NULL), if(length(title) > 100, 'title_long', NULL),
               if(length(mag_type) > 10, 'mag_type_long', NULL),
               if(length(sources) > 45, 'sources_long', NULL),
               if(length(url) > 100, 'url_long', NULL)] IF rule IS NOT NULL] AS violations
    FROM record_events
)
SELECT record_id, id, violations,
       CASE WHEN len(violations) > 0 THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY id, len(violations)
                                    ORDER BY updated_ms DESC, record_id DESC) = 1 THEN 'written'
            ELSE 'superseded' END AS outcome
FROM checked
