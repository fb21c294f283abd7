-- uses: feature_events as places, region_rings as rings, feature_winners
SELECT * FROM feature_winners
WHERE updated_datetime >= (SELECT coalesce(max(updated_datetime) - INTERVAL 7 DAY, '-infinity')
                           FROM feed_events)
