-- uses: map_figures
WITH shaded AS (
    SELECT * EXCLUDE (tooltip, low, high),
           if(high = low, 1, least(6, 1 + 6 * (event_count - low) // (high - low)))::INTEGER
               AS color_class,
           tooltip
    FROM (SELECT *, min(event_count) OVER () AS low, max(event_count) OVER () AS high
          FROM map_figures WHERE activity_rank > 3)
)
SELECT * FROM region_centroids LEFT JOIN shaded USING (region)
