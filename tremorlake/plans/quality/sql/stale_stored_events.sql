-- uses: newest_records as places, region_rings as rings, tagged
SELECT id,
       CASE WHEN new.lon IS NULL OR new.lat NOT BETWEEN 17 AND 20
                 OR new.lon NOT BETWEEN -69 AND -63.5 THEN 'outside_box'
            WHEN coalesce(new.mag, 0) <= 0 THEN 'no_magnitude'
            WHEN match_count = 0 THEN 'no_region' END AS reason,
       old.mag AS stored_mag, old.region AS stored_region, record_id,
       new.mag AS revised_mag, new.lat AS revised_lat, new.lon AS revised_lon
FROM tagged AS new JOIN feed_events AS old USING (id)
WHERE new.updated_datetime > old.updated_datetime AND reason IS NOT NULL
