-- uses: report_events
WITH dated AS (
    SELECT *, strftime(date_time, '%Y-%m') AS event_month, date_time::DATE AS day FROM report_events
), overall AS (
    SELECT event_month, count(*) AS event_count, avg(mag) AS mean_mag, median(mag) AS median_mag,
           first(mag ORDER BY same_mag DESC, mag) AS mode_mag, max(mag) AS peak_mag,
           first(date_time ORDER BY mag DESC, date_time) AS peak_time,
           first(region ORDER BY same_region DESC, region) AS busiest_region
    FROM (SELECT *, count(*) OVER (PARTITION BY event_month, mag) AS same_mag,
                 count(region) OVER (PARTITION BY event_month, region) AS same_region FROM dated)
    GROUP BY ALL
), days AS (
    SELECT event_month, day, count(mag) AS n
    FROM (SELECT event_month, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM dated GROUP BY event_month)
    LEFT JOIN dated USING (event_month, day) GROUP BY ALL
)
SELECT * EXCLUDE (busiest_region), busiest_region
FROM overall
JOIN (SELECT event_month, first(day ORDER BY n DESC, day) AS busiest_day,
             first(day ORDER BY n, day) AS quietest_day FROM days GROUP BY ALL) USING (event_month)
