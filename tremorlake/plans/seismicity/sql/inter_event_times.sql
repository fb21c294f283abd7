WITH gaps AS (
    SELECT region, lag(date_time) OVER (PARTITION BY region ORDER BY date_time) AS began,
           date_diff('second', began, date_time) AS gap
    FROM feed_events WHERE isfinite(mag) AND mag >= 1 AND region IS NOT NULL
)
SELECT region, count(*) AS gap_count, avg(gap) AS mean_gap_s,
       quantile_cont(gap, 0.5) AS median_gap_s, quantile_cont(gap, 0.9) AS p90_gap_s,
       max(gap) AS longest_gap_s, first(began ORDER BY gap DESC, began) AS longest_gap_start
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
