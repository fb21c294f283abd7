-- uses: page_events
SELECT * FROM page_events WHERE date_time >= '1986-01-01' AND date_time < '2020-10-01'
