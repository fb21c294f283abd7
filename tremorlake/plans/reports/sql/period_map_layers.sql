-- uses: report_events, region_centroids
WITH ranked AS (
    SELECT report_type, left(date_time::VARCHAR, letters) AS period_name, region, count(*) AS event_count,
           min(mag) AS min_mag, max(mag) AS max_mag, avg(mag) AS mean_mag,
           row_number() OVER (PARTITION BY period_name ORDER BY count(*) DESC, region)::INTEGER
               AS activity_rank
    FROM report_events, (VALUES ('m', 7), ('y', 4)) AS kinds(report_type, letters)
    WHERE region IS NOT NULL
    GROUP BY report_type, period_name, region
), maps AS (
    FROM (VALUES ('activity', 9, 0), ('quieter', 6, 3)) AS maps(map_name, classes, left_out)
), shaded AS (
    SELECT * EXCLUDE (classes, left_out, low, high),
           if(high = low, 1,
              least(classes, 1 + classes * (event_count - low) // (high - low)))::INTEGER
               AS color_class,
           if(map_name = 'quieter' OR activity_rank <= 2,
              '<b>Region: </b>' || region || '<br> <b>Count: </b>' || event_count
                  || '<br> <b>Maximum Magnitude: </b>' || max_mag || '<br>', NULL) AS tooltip
    FROM (SELECT *, min(event_count) OVER shown AS low, max(event_count) OVER shown AS high
          FROM ranked JOIN maps ON activity_rank > left_out
          WINDOW shown AS (PARTITION BY period_name, map_name))
)
FROM (FROM (SELECT DISTINCT report_type, period_name, map_name FROM ranked, maps), region_centroids)
LEFT JOIN shaded USING (report_type, period_name, map_name, region)
