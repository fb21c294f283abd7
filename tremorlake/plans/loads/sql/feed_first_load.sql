-- uses: feature_events as places, drawn_rings as rings, feature_winners
WITH history AS (
    SELECT id, title, mag, upper(mag_type) AS mag_type, sources, url, date_time, updated_datetime,
           lat, lon, depth, found_region AS region
    FROM tagged
    WHERE fetched_at < '2020-09-14' AND date_time BETWEEN '1600-01-01' AND '2020-09-10 23:59:59'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
), changed AS (
    FROM feature_winners ANTI JOIN history USING (id, updated_datetime)
    WHERE updated_datetime >= (SELECT coalesce(max(updated_datetime) - INTERVAL 7 DAY, '-infinity')
                               FROM history)
)
FROM changed UNION ALL FROM history ANTI JOIN changed USING (id)
