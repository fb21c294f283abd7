-- uses: containing
-- The table "places" with the first containing polygon and the number of them.
SELECT places.*, found_region, coalesce(match_count, 0) AS match_count
FROM places
LEFT JOIN (SELECT lon, lat, min(name) AS found_region, count(*) AS match_count
           FROM containing GROUP BY ALL) USING (lon, lat)
