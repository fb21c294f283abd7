-- uses: row_cells as cells, read_cells
WITH checked AS (
    SELECT *,
           [rule FOR rule IN [
               if(date_time IS NULL, 'time_null', NULL), if(lat IS NULL, 'lat_null', NULL),
               if(length(id) > 45, 'id_long', NULL),
               if(length(mag_type) > 10, 'mag_type_long', NULL),
               if(length(sources) > 45, 'sources_long', NULL)] IF rule IS NOT NULL] AS violations
    FROM read_cells
)
SELECT row_id, id, date_time, lat, lon, mag, mag_type, sources, depth, violations,
       CASE WHEN len(violations) > 0 THEN 'rejected'
            WHEN mag IS NULL OR mag <= 0 THEN 'filtered'
            WHEN row_number() OVER (PARTITION BY id, len(violations), mag > 0
                                    ORDER BY arrival DESC) = 1 THEN 'written'
            ELSE 'superseded' END AS outcome
FROM checked
