-- uses: report_events
SELECT event_day, count(mag) AS event_count, min(mag) AS min_mag, max(mag) AS max_mag,
       avg(mag) AS mean_mag
FROM (SELECT unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE, INTERVAL 1 DAY))::DATE
             AS event_day FROM report_events)
LEFT JOIN report_events ON date_time::DATE = event_day
GROUP BY ALL
