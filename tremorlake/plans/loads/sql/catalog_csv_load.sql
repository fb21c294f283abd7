-- uses: export_cells as cells, typed_cells as places, region_rings as rings, tagged
WITH stage AS (
    SELECT id, date_time, lat, lon, mag, mag_type, sources, depth, found_region AS region
    FROM tagged WHERE mag > 0 AND match_count > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
)
FROM stage UNION ALL FROM catalog_events ANTI JOIN stage USING (id)
