-- uses: record_events as places, region_rings as rings, containing
SELECT record_id, name AS region, id, lon, lat FROM places JOIN containing USING (lon, lat)
