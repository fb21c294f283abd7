-- uses: row_cells as cells, typed_cells
WITH listed AS (
    SELECT DISTINCT floor(4 * lon)::INTEGER AS cell_x, floor(4 * lat)::INTEGER AS cell_y, id, date_time
    FROM typed_cells WHERE lon IS NOT NULL
), marked AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY cell_x, cell_y ORDER BY date_time)
                          + INTERVAL 6 HOUR AS after_pause
    FROM listed
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cell_x, cell_y ORDER BY date_time) AS run
    FROM marked
)
SELECT cell_x, cell_y, min(date_time) AS first_time, max(date_time) AS last_time,
       count(*) AS event_count
FROM numbered GROUP BY cell_x, cell_y, run HAVING count(*) >= 3
