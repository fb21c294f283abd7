-- uses: record_events
SELECT id, min(fetched_at) FILTER (mag >= 4) AS alerted_at, max(mag) AS highest_mag,
       last(mag ORDER BY updated_ms, record_id) AS current_mag,
       last(title ORDER BY updated_ms, record_id) AS current_title,
       if(current_mag >= 4, 'active', 'withdrawn') AS alert_state
FROM record_events WHERE id IS NOT NULL AND updated_ms IS NOT NULL
GROUP BY id HAVING highest_mag >= 4
