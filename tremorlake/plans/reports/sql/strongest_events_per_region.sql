-- uses: report_events
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY mag DESC, date_time, catalog_name, id)::INTEGER
           AS mag_rank,
       catalog_name, id, mag, date_time, lat, lon, depth
FROM report_events WHERE region IS NOT NULL
QUALIFY mag_rank <= 10
