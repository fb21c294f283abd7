WITH placemarks AS (
    SELECT map_id, generate_subscripts(found, 1) AS position, unnest(found) AS xml
    FROM (SELECT map_id, regexp_extract_all(kml, '(?s)<Placemark\b.*?</Placemark>') AS found
          FROM region_files)
), drawn AS (
    SELECT map_id, position,
           regexp_extract(xml, '(?s)<name>\s*(.*?)\s*</name>', 1).replace('&apos;', '''')
               .replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>')
               .replace('&amp;', '&') AS region,
           [{'x': split_part(triple, ',', 1)::DOUBLE, 'y': split_part(triple, ',', 2)::DOUBLE}
            FOR triple IN regexp_extract_all(
                regexp_extract(xml, '(?s)<outerBoundaryIs>.*?<coordinates>(.*?)<', 1), '\S+')] AS ring
    FROM placemarks
)
SELECT region, map_id, ring,
       'POLYGON ((' || array_to_string([p.x || ' ' || p.y FOR p IN ring], ', ') || '))' AS wkt
FROM drawn WHERE region <> '' AND len(ring) >= 4 AND ring[1] = ring[-1]
QUALIFY row_number() OVER (PARTITION BY region ORDER BY map_id DESC, position DESC) = 1
