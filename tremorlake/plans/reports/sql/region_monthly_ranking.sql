-- uses: report_events
WITH ranked AS (
    SELECT *, n / sum(n) OVER (PARTITION BY opens) AS share,
           row_number() OVER (PARTITION BY opens ORDER BY n DESC, region)::INTEGER AS place
    FROM (SELECT date_trunc('month', date_time) AS opens, region, count(*) AS n
          FROM report_events WHERE region IS NOT NULL GROUP BY ALL)
)
SELECT strftime(this.opens, '%Y-%m') AS event_month, this.region, this.n AS event_count,
       this.share AS month_share, this.place AS activity_rank,
       coalesce(earlier.n, 0) AS previous_count, earlier.place AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS earlier
  ON earlier.region = this.region AND earlier.opens = this.opens - INTERVAL 1 MONTH
