-- uses: page_cells as cells, typed_cells as places, region_rings as rings, tagged
-- The last loadable listing of each id on the saved pages.
SELECT id, date_time, lat, lon, mag, mag_type, sources, depth, found_region AS region
FROM tagged
WHERE mag > 0 AND lat BETWEEN 17 AND 20 AND lon BETWEEN -69 AND -63.5 AND match_count > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
