-- uses: row_cells as cells, typed_cells
SELECT DISTINCT id, date_time, lat, lon, mag, mag_type, sources, depth FROM typed_cells WHERE mag > 0
