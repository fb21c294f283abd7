-- uses: all_events as places, region_rings as rings, tagged
SELECT catalog_name, id, region AS old_region, found_region AS new_region
FROM tagged WHERE region IS DISTINCT FROM found_region
