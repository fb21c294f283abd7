SELECT record_id, id, title, mag, lower(mag_type) AS mag_type, sources, url,
       make_timestamp(floor(time_ms / 1000)::BIGINT * 1000000) AS date_time,
       make_timestamp(floor(updated_ms / 1000)::BIGINT * 1000000) AS updated_datetime,
       lat, lon, depth
FROM feed_records WHERE mag > 0 AND NOT isnan(mag)
