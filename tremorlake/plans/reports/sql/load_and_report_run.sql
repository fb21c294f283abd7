-- reads results of: feed_delta_load, catalog_delta_load
WITH events AS (
    SELECT *, left(date_time::VARCHAR, letters) AS period_name, date_time::DATE AS day
    FROM (SELECT 'feed' AS catalog_name, -1 AS side, * FROM feed_events
          UNION ALL BY NAME SELECT 'local' AS catalog_name, -1 AS side, * FROM catalog_events
          UNION ALL BY NAME SELECT 'feed' AS catalog_name, 1 AS side, * FROM feed_delta_load
          UNION ALL BY NAME SELECT 'local' AS catalog_name, 1 AS side, * FROM catalog_delta_load),
         (VALUES ('m', 7), ('y', 4)) AS kinds(report_type, letters)
    WHERE isfinite(mag) AND mag >= 1
), changed AS (
    SELECT report_type, period_name, sum(earlier)::BIGINT AS count_before,
           sum(greatest(surplus, 0))::BIGINT AS added_count,
           sum(greatest(-surplus, 0))::BIGINT AS removed_count
    FROM (SELECT report_type, period_name, count(*) FILTER (side < 0) AS earlier,
                 sum(side) AS surplus
          FROM events GROUP BY report_type, period_name, mag, date_time, lat, lon, region)
    GROUP BY ALL HAVING bool_or(surplus <> 0)
), loaded AS (
    SELECT *, count(*) OVER (PARTITION BY period_name, mag) AS same_mag,
           count(*) OVER (PARTITION BY period_name, region) AS same_region
    FROM events WHERE side > 0
), overall AS (
    SELECT period_name, count(*) AS n, avg(mag) AS mean_mag, median(mag) AS median_mag,
           first(mag ORDER BY same_mag DESC, mag) AS mode_mag, max(mag) AS peak_mag,
           first(date_time ORDER BY mag DESC, date_time) AS peak_time,
           first(region ORDER BY mag DESC, date_time, catalog_name, id) AS peak_region,
           first(region ORDER BY region IS NULL, same_region DESC, region) AS busiest_region,
           first(region ORDER BY region IS NULL, same_region, region) AS quietest_region
    FROM loaded GROUP BY ALL
), days AS (
    SELECT period_name, first(day ORDER BY n DESC, day) AS busiest_day,
           first(day ORDER BY n, day) AS quietest_day
    FROM (SELECT period_name, day, count(mag) AS n
          FROM (SELECT period_name,
                       unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
                FROM loaded GROUP BY period_name)
          LEFT JOIN loaded USING (period_name, day) GROUP BY ALL)
    GROUP BY ALL
)
SELECT changed.*, coalesce(n, 0) AS event_count, mean_mag, median_mag, mode_mag, peak_mag, peak_time,
       peak_region, busiest_day, quietest_day, busiest_region, quietest_region
FROM changed LEFT JOIN overall USING (period_name) LEFT JOIN days USING (period_name)
