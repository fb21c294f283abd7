WITH used AS (FROM feed_events WHERE isfinite(mag) AND mag >= 1 AND lon IS NOT NULL)
SELECT s.id, s.date_time, s.mag,
       count(*) FILTER (e.date_time < s.date_time) AS foreshock_count,
       count(*) FILTER (e.date_time > s.date_time) AS aftershock_count,
       max(e.mag) FILTER (e.date_time > s.date_time) AS max_aftershock_mag
FROM used AS s JOIN used AS e
  ON e.date_time BETWEEN s.date_time - INTERVAL 1 DAY AND s.date_time + INTERVAL 1 DAY
WHERE s.mag >= 5
  AND 2 * 6371 * asin(sqrt(sin(radians(e.lat - s.lat) / 2) ** 2
          + cos(radians(s.lat)) * cos(radians(e.lat)) * sin(radians(e.lon - s.lon) / 2) ** 2)) <= 20
GROUP BY ALL
