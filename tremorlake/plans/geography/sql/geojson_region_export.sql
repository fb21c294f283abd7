-- uses: region_centroids, region_rings
SELECT region, lat, lon, 'Polygon' AS geometry_type, ring
FROM region_centroids JOIN region_rings ON name = region
