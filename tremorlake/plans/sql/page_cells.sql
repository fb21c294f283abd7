-- uses: html_table_scan
SELECT (fetched_at, page_id, row_no) AS arrival,
       arg_min(cell_text, column_no) FILTER (header_text = 'UTC Time') AS utc_time,
       arg_min(cell_text, column_no) FILTER (header_text = 'Mag') AS mag,
       arg_min(cell_text, column_no) FILTER (header_text = 'Lat') AS lat,
       arg_min(cell_text, column_no) FILTER (header_text = 'Long') AS lon,
       arg_min(cell_text, column_no) FILTER (header_text = 'Depth') AS depth,
       arg_min(cell_text, column_no) FILTER (header_text = 'Network') AS network
FROM html_table_scan JOIN catalog_pages USING (page_id)
GROUP BY fetched_at, page_id, row_no
