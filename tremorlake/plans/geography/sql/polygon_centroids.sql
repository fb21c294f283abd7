-- uses: polygon_rings
-- Each polygon is a fan of signed triangles from its first point.
WITH triangles AS (
    SELECT layer_name, name, len(ring) AS points, ring[1] AS a, ring[i] AS b, ring[i + 1] AS c
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM polygon_rings)
), weighed AS (
    SELECT *, ((b.x - a.x) * (c.y - a.y) - (c.x - a.x) * (b.y - a.y)) / 2 AS part FROM triangles
)
SELECT layer_name, name AS polygon_name, points::INTEGER AS point_count,
       min(b.x) AS min_lon, max(b.x) AS max_lon, min(b.y) AS min_lat, max(b.y) AS max_lat,
       abs(sum(part)) AS area,
       sum(part * (a.x + b.x + c.x) / 3) / sum(part) AS lon,
       sum(part * (a.y + b.y + c.y) / 3) / sum(part) AS lat
FROM weighed GROUP BY ALL
