SELECT f.id AS feed_id, c.id AS local_id,
       date_diff('second', f.date_time, c.date_time) AS time_gap_s,
       2 * 6371 * asin(sqrt(sin(radians(c.lat - f.lat) / 2) ** 2
           + cos(radians(f.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - f.lon) / 2) ** 2)) AS km,
       f.mag AS feed_mag, c.mag AS local_mag, f.mag_type
FROM feed_events AS f JOIN catalog_events AS c
  ON c.date_time BETWEEN f.date_time - INTERVAL 10 SECOND AND f.date_time + INTERVAL 10 SECOND
WHERE km <= 25
