SELECT row_number() OVER (ORDER BY id)::INTEGER AS row_no, id, {'x': lon, 'y': lat} AS epicenter,
       count(*) OVER () AS untagged_count
FROM feed_events WHERE region IS NULL
QUALIFY row_no <= 5
