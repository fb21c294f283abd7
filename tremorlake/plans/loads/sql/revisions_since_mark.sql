-- uses: clean_feed_events
SELECT DISTINCT * FROM clean_feed_events
WHERE lat BETWEEN 17 AND 20 AND lon BETWEEN -69 AND -63.5
  AND NOT EXISTS (
      FROM (SELECT max(updated_datetime) - INTERVAL 7 DAY AS cutoff FROM feed_events)
      WHERE coalesce(updated_datetime, '-infinity') < cutoff)
