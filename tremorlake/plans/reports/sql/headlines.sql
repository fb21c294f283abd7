-- The headline figures of the table "chosen".
WITH days AS (
    SELECT day, count(mag) AS n
    FROM (SELECT unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE,
                                        INTERVAL 1 DAY))::DATE AS day FROM chosen)
    LEFT JOIN chosen ON date_time::DATE = day GROUP BY ALL
), regions AS (
    SELECT region, count(*) AS n FROM chosen WHERE region IS NOT NULL GROUP BY ALL
)
SELECT *
FROM (SELECT count(*) AS event_count, round_even(avg(mag) * 100, 0) / 100 AS mean_mag,
             median(mag) AS median_mag,
             (SELECT mag FROM chosen GROUP BY mag ORDER BY count(*) DESC, mag LIMIT 1) AS mode_mag,
             max(mag) AS peak_mag, first(date_time ORDER BY mag DESC, date_time) AS peak_time,
             first(region ORDER BY mag DESC, date_time, catalog_name, id) AS peak_region
      FROM chosen),
     (SELECT first(day ORDER BY n DESC, day) AS busiest_day, max(n) AS busiest_day_count,
             first(day ORDER BY n, day) AS quietest_day, min(n) AS quietest_day_count
      FROM days),
     (SELECT first(region ORDER BY n DESC, region) AS busiest_region, max(n) AS busiest_region_count,
             first(region ORDER BY n, region) AS quietest_region, min(n) AS quietest_region_count
      FROM regions)
