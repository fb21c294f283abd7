-- uses: feature_events
SELECT id, title, mag, upper(mag_type) AS mag_type, sources, url, date_time, updated_datetime,
       lat, lon, depth, NULL::VARCHAR AS region
FROM feature_events WHERE date_time BETWEEN '1600-01-01' AND '2020-09-10 23:59:59'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
