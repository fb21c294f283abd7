WITH marks AS (
    SELECT 'feed' AS catalog_name, max(updated_datetime) AS high_water_mark,
           max(updated_datetime) - INTERVAL 7 DAY AS resume_from
    FROM feed_events
    UNION ALL
    SELECT 'local', max(date_time), date_trunc('minute', max(date_time)) FROM catalog_events
)
SELECT *,
       CASE catalog_name WHEN 'feed' THEN
           'format=geojson&minlatitude=17&maxlatitude=20&minlongitude=-69&maxlongitude=-63.5'
           || strftime(resume_from, '&updatedafter=%Y-%m-%dT%H:%M:%S') END AS request_text,
       CASE catalog_name WHEN 'local' THEN
           string_split(strftime(resume_from, '%Y %-m %-d %-H %-M 2020 10 20 23 59'), ' ')
       END AS form_fields
FROM marks
