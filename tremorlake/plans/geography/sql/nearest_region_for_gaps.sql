-- uses: all_events as places, region_rings as rings, tagged
WITH gaps AS (
    SELECT catalog_name, id, lon, lat FROM tagged WHERE match_count = 0
), distances AS (
    SELECT lon, lat, name,
           min(CASE WHEN (lon - x0) * (x1 - x0) + (lat - y0) * (y1 - y0) > 0
                     AND (lon - x1) * (x0 - x1) + (lat - y1) * (y0 - y1) > 0
                    THEN abs((x1 - x0) * (lat - y0) - (y1 - y0) * (lon - x0))
                         / sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))
                    ELSE sqrt((lon - x0) * (lon - x0) + (lat - y0) * (lat - y0)) END) AS distance
    FROM (SELECT DISTINCT lon, lat FROM gaps) CROSS JOIN edges
    GROUP BY lon, lat, name
), nearest AS (
    SELECT lon, lat, min(name) AS nearest_region, min(distance) AS distance
    FROM (FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY lon, lat) + 1e-9)
    GROUP BY ALL
)
SELECT catalog_name, id, nearest_region, if(distance < 1e-9, 0, distance) AS distance_deg
FROM gaps LEFT JOIN nearest USING (lon, lat)
