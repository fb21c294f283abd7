-- uses: all_events, candidate_pairs
SELECT catalog_name, id, date_time, lat, lon, depth, mag, region
FROM all_events
WHERE isfinite(mag)
  AND (catalog_name = 'local'
       OR id NOT IN (SELECT feed_id FROM candidate_pairs WHERE isfinite(local_mag)))
