-- uses: newest_records
SELECT id, new.title, new.mag, lower(new.mag_type) AS mag_type, new.sources, new.url, new.date_time,
       new.updated_datetime, new.lat, new.lon, new.depth, NULL::VARCHAR AS region,
       if(old.id IS NULL, 'inserted', 'replaced') AS load_action
FROM newest_records AS new LEFT JOIN feed_events AS old USING (id)
WHERE new.updated_datetime IS DISTINCT FROM old.updated_datetime
UNION ALL
SELECT old.*, if(new.id IS NULL, 'untouched', 'unchanged')
FROM feed_events AS old LEFT JOIN newest_records AS new ON new.id = old.id
WHERE new.id IS NULL OR new.updated_datetime = old.updated_datetime
