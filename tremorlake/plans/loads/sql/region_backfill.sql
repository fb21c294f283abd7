-- uses: all_events as places, region_rings as rings, tagged
SELECT * EXCLUDE (catalog_name, found_region, match_count)
         REPLACE (coalesce(region, found_region) AS region)
FROM tagged WHERE catalog_name = 'feed'
