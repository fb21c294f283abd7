-- uses: report_events
SELECT * FROM report_events WHERE year(date_time) = 2020
