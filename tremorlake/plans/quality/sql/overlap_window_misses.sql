WITH records AS (
    SELECT id, updated_ms, fetched_at::DATE AS day
    FROM feed_records WHERE id IS NOT NULL AND updated_ms IS NOT NULL
), revisions AS (
    SELECT *, (SELECT max(updated_ms) FROM records WHERE day < arrival_day) AS mark,
           updated_ms = max(updated_ms) OVER (PARTITION BY id) AS is_newest
    FROM (SELECT id, updated_ms, min(day) AS arrival_day FROM records GROUP BY ALL)
)
SELECT overlap_days, count(id) AS revision_count,
       count(*) FILTER (updated_ms < mark - overlap_days * 86400000::BIGINT) AS missed_count,
       count(*) FILTER (updated_ms < mark - overlap_days * 86400000::BIGINT AND is_newest)
           AS stale_event_count
FROM (VALUES (0), (1), (3), (7), (14), (30)) AS lengths(overlap_days)
LEFT JOIN revisions ON true
GROUP BY ALL
