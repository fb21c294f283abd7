SELECT row_number() OVER (ORDER BY date_time DESC, id)::INTEGER AS row_no, *
FROM feed_events
QUALIFY row_no <= 50
