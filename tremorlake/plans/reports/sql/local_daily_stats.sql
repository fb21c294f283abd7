-- uses: report_events
WITH shifted AS (
    SELECT mag, date_time - INTERVAL 4 HOUR AS clock FROM report_events WHERE year(clock) = 2020
)
SELECT local_day, count(mag) AS event_count, min(mag) AS min_mag, max(mag) AS max_mag,
       avg(mag) AS mean_mag, first(clock ORDER BY mag DESC, clock) AS peak_local_time
FROM (SELECT unnest(generate_series(min(clock)::DATE, max(clock)::DATE, INTERVAL 1 DAY))::DATE
             AS local_day FROM shifted)
LEFT JOIN shifted ON clock::DATE = local_day
GROUP BY ALL
