-- uses: record_events
WITH revisions AS (
    SELECT *, count(*) OVER revision AS delivery_count,
           min(fetched_at) OVER revision AS first_fetched_at
    FROM record_events WHERE id IS NOT NULL AND updated_ms IS NOT NULL
    WINDOW revision AS (PARTITION BY id, updated_ms)
    QUALIFY record_id = max(record_id) OVER revision
)
SELECT id, updated_ms, (row_number() OVER history)::INTEGER AS revision_no,
       lead(updated_ms) OVER history AS valid_to_ms, delivery_count, first_fetched_at,
       time_ms, mag, lat, lon, depth, mag - lag(mag) OVER history AS mag_change
FROM revisions
WINDOW history AS (PARTITION BY id ORDER BY updated_ms)
