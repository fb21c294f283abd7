-- Each page's host and path, and the longest of the ready-made rules that fits them.
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(ending, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(ending || prefix, length(ending || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || ending) AND starts_with(path, prefix)
GROUP BY ALL
