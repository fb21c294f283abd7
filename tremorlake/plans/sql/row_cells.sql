SELECT (fetched_at, row_id) AS arrival, row_id, utc_time, mag, lat, lon, depth, network
FROM catalog_rows
