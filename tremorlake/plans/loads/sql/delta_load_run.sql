-- uses: feed_delta_stage, page_cells as cells, typed_cells
-- The local side is tagged here, as the shared statements serve one set of places at a time.
WITH listed AS (
    FROM typed_cells
    WHERE mag > 0 AND lat BETWEEN 17 AND 20 AND lon BETWEEN -69 AND -63.5
      AND date_time::DATE <= '2020-10-20'
      AND date_time >= (SELECT coalesce(date_trunc('minute', max(date_time)), '-infinity')
                        FROM catalog_events)
), local_stage AS (
    SELECT DISTINCT id
    FROM listed JOIN edges ON lat BETWEEN least(y0, y1) AND greatest(y0, y1)
    GROUP BY id, arrival, name
    HAVING count(*) FILTER ((y0 > lat) <> (y1 > lat)
                            AND lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)) % 2 = 1
       AND NOT bool_or(lon BETWEEN least(x0, x1) AND greatest(x0, x1)
                       AND (x1 - x0) * (lat - y0) = (y1 - y0) * (lon - x0))
), counts AS (
    SELECT 'feed' AS catalog_name, max(old.updated_datetime) - INTERVAL 7 DAY AS resume_from,
           count(old.id) AS rows_before, count(new.id) AS staged,
           count(*) FILTER (new.updated_datetime <> old.updated_datetime) AS replaced,
           count(*) FILTER (old.id IS NULL) AS inserted
    FROM feed_events AS old FULL JOIN feed_delta_stage AS new ON new.id = old.id
    UNION ALL
    SELECT 'local', date_trunc('minute', max(date_time)), count(old.id), count(new.id),
           count(*) FILTER (new.id = old.id), count(*) FILTER (old.id IS NULL)
    FROM catalog_events AS old FULL JOIN local_stage AS new ON new.id = old.id
)
SELECT *, rows_before - replaced AS rows_after_delete, rows_before + inserted AS rows_after
FROM counts
