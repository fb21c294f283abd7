-- uses: month_events
SELECT row_number() OVER (ORDER BY date_time, catalog_name, id) AS row_no,
       mag, date_time, lat, lon, region
FROM month_events
