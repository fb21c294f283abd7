-- uses: all_events
SELECT * FROM all_events WHERE isfinite(mag) AND mag >= 1
