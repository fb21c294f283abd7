-- uses: report_events
WITH days AS (
    SELECT region, date_time::DATE AS event_day, count(*) AS event_count
    FROM report_events WHERE region IS NOT NULL GROUP BY ALL
), rolling AS (
    SELECT this.*,
           sum(if(this.event_day - other.event_day <= 6, other.event_count, 0))::BIGINT AS week_count,
           sum(if(this.event_day > other.event_day, other.event_count, 0))::BIGINT AS baseline_count
    FROM days AS this JOIN days AS other
      ON other.region = this.region AND other.event_day BETWEEN this.event_day - 30 AND this.event_day
    GROUP BY ALL
)
SELECT *, event_count >= 5 AND 6 * event_count >= baseline_count AS is_spike FROM rolling
