-- uses: all_events as places, region_rings as rings, containing
SELECT catalog_name, id, lon, lat, list(name ORDER BY name) AS regions
FROM places JOIN containing USING (lon, lat)
GROUP BY ALL HAVING count(*) > 1
