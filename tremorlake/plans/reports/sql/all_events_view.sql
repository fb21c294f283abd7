-- uses: all_events
SELECT * FROM all_events
