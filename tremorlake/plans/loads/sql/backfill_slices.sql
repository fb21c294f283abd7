-- uses: all_events
WITH bounds AS (
    SELECT 'feed' AS catalog_name,
           unnest(['1600-01-01', '2014-01-02', '2019-01-02', '2020-09-11']::TIMESTAMP[]) AS opens
    UNION ALL
    SELECT 'local', unnest(range(DATE '1986-01-01', DATE '2020-01-01', INTERVAL 1 YEAR)
                           || range(DATE '2020-01-01', DATE '2020-11-01', INTERVAL 1 MONTH))
), slices AS (
    SELECT *, (row_number() OVER in_order)::INTEGER AS slice_no,
           lead(opens) OVER in_order - INTERVAL 1 SECOND AS closes
    FROM bounds WINDOW in_order AS (PARTITION BY catalog_name ORDER BY opens)
    QUALIFY closes IS NOT NULL
), counted AS (
    SELECT slices.catalog_name, slice_no, strftime(opens, '%Y-%m-%dT%H:%M:%S') AS start_text,
           strftime(closes, '%Y-%m-%dT%H:%M:%S') AS end_text, count(id) AS event_count
    FROM slices LEFT JOIN all_events
      ON all_events.catalog_name = slices.catalog_name AND date_time BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT *, CASE catalog_name WHEN 'feed' THEN event_count > 20000 END AS over_limit,
       CASE catalog_name WHEN 'feed' THEN
           'format=geojson&minlatitude=17&maxlatitude=20&minlongitude=-69&maxlongitude=-63.5'
           || '&starttime=' || start_text || '&endtime=' || end_text END AS request_text
FROM counted
