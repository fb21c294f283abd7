-- uses: csv_catalog_scan
SELECT (saved_at, file_id, row_no) AS arrival, utc_time, mag, lat, lon, depth, network
FROM csv_catalog_scan JOIN catalog_exports USING (file_id)
