-- uses: report_events
SELECT cells_per_degree, floor(lon * cells_per_degree)::INTEGER AS cell_x,
       floor(lat * cells_per_degree)::INTEGER AS cell_y, count(*) AS event_count,
       max(mag) AS max_mag, avg(mag) AS mean_mag, avg(depth) AS mean_depth
FROM report_events, (VALUES (4), (16), (64)) AS zooms(cells_per_degree)
WHERE isfinite(lon) AND isfinite(lat)
GROUP BY ALL
