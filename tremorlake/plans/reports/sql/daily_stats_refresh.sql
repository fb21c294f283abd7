-- uses: record_events
WITH newest AS (
    FROM record_events WHERE id IS NOT NULL AND time_ms IS NOT NULL AND updated_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ms DESC, record_id DESC) = 1
), applied AS (
    SELECT id, new.date_time, new.mag, old.date_time AS old_time
    FROM newest AS new LEFT JOIN feed_events AS old USING (id)
    WHERE old.id IS NULL OR new.updated_datetime > old.updated_datetime
), touched AS (
    SELECT DISTINCT unnest([date_time, old_time])::DATE AS event_day FROM applied
), states AS (
    SELECT date_time, mag, true AS is_before, id NOT IN (SELECT id FROM applied) AS is_after
    FROM feed_events
    UNION ALL
    SELECT date_time, mag, false, true FROM applied
)
SELECT event_day,
       count(mag) FILTER (is_before) AS count_before, max(mag) FILTER (is_before) AS max_before,
       avg(mag) FILTER (is_before) AS mean_before,
       count(mag) FILTER (is_after) AS count_after, max(mag) FILTER (is_after) AS max_after,
       avg(mag) FILTER (is_after) AS mean_after
FROM touched LEFT JOIN (FROM states WHERE isfinite(mag) AND mag >= 1) ON date_time::DATE = event_day
WHERE event_day IS NOT NULL
GROUP BY ALL
