-- uses: record_events as places, region_rings as rings, tagged
SELECT batch_id, count(*) AS record_count, count(*) FILTER (match_count = 1) AS assigned_count,
       count(*) FILTER (match_count > 1) AS overlap_count,
       count(*) FILTER (match_count = 0) AS unassigned_count,
       CASE WHEN max(match_count) > 1 THEN 'overlap' WHEN min(match_count) = 0 THEN 'unassigned'
            ELSE 'clean' END AS verdict
FROM tagged GROUP BY batch_id
