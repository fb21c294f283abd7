-- uses: row_cells as cells, typed_cells
SELECT id, date_time, count(*) AS row_count,
       count(DISTINCT (lat, lon, depth, mag, mag_type, sources)) AS variant_count,
       min(mag) AS min_mag, max(mag) AS max_mag, last(row_id ORDER BY arrival) AS winning_row_id
FROM typed_cells WHERE mag > 0
GROUP BY ALL HAVING variant_count > 1
