-- uses: row_cells as cells, typed_cells
WITH listed AS (
    FROM typed_cells WHERE mag > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
), compared AS (
    SELECT id, new.date_time, if(old.id IS NULL, 'missing', 'changed') AS finding,
           [name FOR name IN [
               if(new.lat IS DISTINCT FROM old.lat, 'lat', NULL),
               if(new.lon IS DISTINCT FROM old.lon, 'lon', NULL),
               if(new.depth IS DISTINCT FROM old.depth, 'depth', NULL),
               if(new.mag IS DISTINCT FROM old.mag, 'mag', NULL),
               if(new.mag_type IS DISTINCT FROM old.mag_type, 'mag_type', NULL),
               if(new.sources IS DISTINCT FROM old.sources, 'sources', NULL)]
            IF name IS NOT NULL AND old.id IS NOT NULL] AS changed_columns,
           old.mag AS stored_mag, new.mag AS listed_mag
    FROM listed AS new LEFT JOIN catalog_events AS old USING (id)
    WHERE new.lat BETWEEN 17 AND 20 AND new.lon BETWEEN -69 AND -63.5
      AND new.date_time < (SELECT date_trunc('minute', max(date_time)) FROM catalog_events)
)
SELECT * FROM compared WHERE finding = 'missing' OR len(changed_columns) > 0
