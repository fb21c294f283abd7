-- uses: record_events
SELECT * FROM record_events
WHERE id IS NOT NULL AND time_ms IS NOT NULL AND updated_ms IS NOT NULL AND lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ms DESC, record_id DESC) = 1
