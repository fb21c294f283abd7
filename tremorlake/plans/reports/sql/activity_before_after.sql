-- uses: report_events
WITH phased AS (
    SELECT *, if(date_time < '2019-12-28', 'before', 'since') AS phase,
           if(phase = 'before', DATE '2019-12-27' - (min(date_time) OVER ())::DATE,
              (max(date_time) OVER ())::DATE - DATE '2019-12-28') + 1 AS days
    FROM report_events
)
SELECT CASE WHEN grouping(region) = 1 THEN 'all' WHEN region IS NULL THEN 'untagged'
            ELSE 'region' END AS level_name,
       coalesce(region, '') AS region, phase, count(*) AS event_count,
       count(*) FILTER (mag >= 4) AS strong_count, avg(mag) AS mean_mag, max(mag) AS max_mag,
       count(*) / max(days) AS events_per_day
FROM phased GROUP BY GROUPING SETS ((phase, phased.region), (phase))
