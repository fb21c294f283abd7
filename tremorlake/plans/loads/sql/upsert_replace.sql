-- uses: row_cells as cells, typed_cells
WITH stage AS (
    SELECT id, date_time, lat, lon, mag, mag_type, sources, depth, NULL::VARCHAR AS region
    FROM typed_cells WHERE mag > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM catalog_events), 'replaced', 'inserted') AS load_action FROM stage
UNION ALL
SELECT *, 'untouched' FROM catalog_events ANTI JOIN stage USING (id)
