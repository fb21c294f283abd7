-- uses: record_events, row_cells as cells, typed_cells
SELECT DISTINCT f.id AS feed_id, c.id AS local_id
FROM record_events AS f JOIN typed_cells AS c
  ON c.date_time BETWEEN f.date_time - INTERVAL 10 SECOND AND f.date_time + INTERVAL 10 SECOND
WHERE f.id IS NOT NULL
  AND 2 * 6371 * asin(sqrt(sin(radians(c.lat - f.lat) / 2) ** 2
          + cos(radians(f.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - f.lon) / 2) ** 2)) <= 25
