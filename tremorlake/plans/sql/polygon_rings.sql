SELECT layer_name, name,
       [{'x': numbers[1]::DOUBLE, 'y': numbers[2]::DOUBLE}
        FOR numbers IN [regexp_extract_all(point, '[-+]?[0-9][-+0-9.eE]*')
                        FOR point IN string_split(wkt, ',')]] AS ring
FROM (SELECT 'region' AS layer_name, region AS name, wkt FROM region_polygons
      UNION ALL
      SELECT 'district', district, wkt FROM district_polygons)
