-- uses: report_events, region_centroids
WITH figures AS (
    SELECT year(date_time)::INTEGER AS event_year, region, count(*) AS event_count,
           avg(mag) AS mean_mag, max(mag) AS max_mag, min(mag) AS min_mag
    FROM report_events WHERE region IS NOT NULL GROUP BY ALL
)
SELECT figures.*,
       row_number() OVER (PARTITION BY event_year ORDER BY event_count DESC, region)::INTEGER
           AS activity_rank,
       lat, lon
FROM figures LEFT JOIN region_centroids USING (region)
