-- uses: year_events
SELECT * FROM year_events WHERE month(date_time) = 1
