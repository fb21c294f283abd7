-- uses: record_events as places, region_rings as rings, tagged
SELECT date_time::DATE AS event_day, found_region AS region, count(*) AS event_count,
       min(mag) AS min_mag, max(mag) AS max_mag, avg(mag) AS mean_mag
FROM (FROM tagged WHERE id IS NOT NULL AND time_ms IS NOT NULL AND updated_ms IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ms DESC, record_id DESC) = 1)
WHERE isfinite(mag) AND mag >= 1 AND match_count > 0
GROUP BY 1, 2
