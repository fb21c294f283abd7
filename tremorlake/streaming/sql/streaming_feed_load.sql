-- uses: feature_events as places, region_rings as rings, feature_winners
SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM feed_events UNION ALL SELECT *, false FROM feature_winners)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_datetime DESC, is_stored DESC) = 1
