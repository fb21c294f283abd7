-- uses: tagged
-- The last loadable revision of each id among tagged features.
SELECT id, title, mag, lower(mag_type) AS mag_type, sources, url, date_time, updated_datetime,
       lat, lon, depth, found_region AS region
FROM tagged
WHERE mag > 0 AND match_count > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
