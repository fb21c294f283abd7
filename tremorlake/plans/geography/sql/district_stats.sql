-- uses: report_events as places, district_rings as rings, containing
SELECT name AS district, count(mag) AS event_count, min(mag) AS min_mag, max(mag) AS max_mag,
       avg(mag) AS mean_mag, max(date_time) AS latest_time
FROM places JOIN containing USING (lon, lat) RIGHT JOIN rings USING (name)
GROUP BY ALL
