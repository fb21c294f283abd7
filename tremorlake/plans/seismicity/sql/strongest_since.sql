WITH used AS (FROM feed_events WHERE isfinite(mag) AND mag >= 1 AND lon IS NOT NULL),
latest AS (
    SELECT e.id, p.id AS previous_id, p.date_time AS previous_time, p.mag AS previous_mag,
           date_diff('second', p.date_time, e.date_time) AS gap_s
    FROM used AS e JOIN used AS p ON p.lat BETWEEN e.lat - 0.23 AND e.lat + 0.23
    WHERE CASE WHEN p.date_time < e.date_time AND p.mag >= e.mag THEN
        2 * 6371 * asin(sqrt(sin(radians(e.lat - p.lat) / 2) ** 2
            + cos(radians(p.lat)) * cos(radians(e.lat)) * sin(radians(e.lon - p.lon) / 2) ** 2)) <= 25
        END
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY p.date_time DESC, p.mag DESC, p.id) = 1
)
FROM (SELECT id, date_time, mag FROM used) LEFT JOIN latest USING (id)
