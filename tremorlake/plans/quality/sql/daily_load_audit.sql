-- uses: record_events
WITH stages AS (
    SELECT id, fetched_at::DATE AS load_day, max(updated_datetime) AS version
    FROM record_events
    WHERE id IS NOT NULL AND time_ms IS NOT NULL AND updated_ms IS NOT NULL AND lat IS NOT NULL
    GROUP BY ALL
), history AS (
    FROM stages UNION ALL SELECT id, DATE '0001-01-01', updated_datetime FROM feed_events
), days AS (
    SELECT stage.load_day, count(*) AS staged, count(*) - count(held.id) AS inserted,
           count(*) FILTER (stage.version <> held.version) AS replaced,
           count(*) FILTER (stage.version < held.version) AS regressed
    FROM stages AS stage
    ASOF LEFT JOIN history AS held ON stage.id = held.id AND stage.load_day > held.load_day
    GROUP BY ALL
), sized AS (
    SELECT *,
           (SELECT count(DISTINCT id) FROM history WHERE load_day < days.load_day) AS rows_before,
           (SELECT count(DISTINCT id) FROM history WHERE load_day <= days.load_day) AS rows_after
    FROM days
)
SELECT load_day, rows_before, staged, inserted, replaced, regressed,
       rows_before - replaced AS rows_after_delete, rows_after
FROM sized
