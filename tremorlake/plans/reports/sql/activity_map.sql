-- uses: map_figures
WITH shaded AS (
    SELECT * EXCLUDE (tooltip, low, high),
           if(high = low, 1, least(9, 1 + 9 * (event_count - low) // (high - low)))::INTEGER
               AS color_class,
           if(activity_rank <= 2, tooltip, NULL) AS tooltip
    FROM (SELECT *, min(event_count) OVER () AS low, max(event_count) OVER () AS high FROM map_figures)
)
SELECT * FROM region_centroids LEFT JOIN shaded USING (region)
