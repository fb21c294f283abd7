-- uses: edges
-- Each point of the table "places" with every polygon of "rings" that strictly contains it.
SELECT lon, lat, name
FROM (SELECT DISTINCT lon, lat FROM places WHERE isfinite(lon) AND isfinite(lat))
JOIN edges ON lat BETWEEN least(y0, y1) AND greatest(y0, y1) AND lon BETWEEN west AND greatest(x0, x1)
GROUP BY ALL
HAVING count(*) FILTER ((y0 > lat) <> (y1 > lat)
                        AND lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)) % 2 = 1
   AND NOT bool_or(lon >= least(x0, x1) AND (x1 - x0) * (lat - y0) = (y1 - y0) * (lon - x0))
