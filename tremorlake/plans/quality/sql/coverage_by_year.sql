-- uses: all_events
SELECT names.catalog_name, event_year::INTEGER AS event_year, count(id) AS event_count,
       count(id) - count(mag) AS null_mag, count(id) - count(mag_type) AS null_mag_type,
       count(id) - count(lon) AS null_lon, count(id) - count(depth) AS null_depth,
       count(id) - count(region) AS null_region,
       count(*) FILTER (isfinite(mag) AND mag >= 1) AS report_count,
       null_mag / nullif(event_count, 0) AS null_mag_share
FROM (VALUES ('feed'), ('local')) AS names(catalog_name)
CROSS JOIN (SELECT unnest(generate_series(year(min(date_time)), year(max(date_time)))) AS event_year
            FROM all_events)
LEFT JOIN all_events ON all_events.catalog_name = names.catalog_name AND year(date_time) = event_year
GROUP BY 1, 2
