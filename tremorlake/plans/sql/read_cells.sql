-- The rows of the table "cells" as events, with nulls for what cannot be read.
WITH bare AS (
    SELECT * EXCLUDE (utc_time, mag, lat, lon, depth, network),
           regexp_replace(COLUMNS('^(utc_time|mag|lat|lon|depth|network)$'), '^\s+|\s+$', '', 'g')
    FROM cells
), split AS (
    SELECT * REPLACE (regexp_extract_all(mag, '\S+')[1] AS mag),
           regexp_extract_all(mag, '\S+')[2] AS mag_type,
           if(regexp_full_match(utc_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
              try_cast(utc_time[:19] AS TIMESTAMP), NULL) AS date_time
    FROM bare
)
SELECT * EXCLUDE (utc_time, mag, lat, lon, depth, network),
       if(date_time IS NULL, NULL, regexp_replace(utc_time, '\D', '', 'g')) AS id,
       try_cast(regexp_extract(COLUMNS('^(mag|lat|lon|depth)$'), '^[-+]?(\d+\.?\d*|\.\d+)$')
                AS DOUBLE),
       nullif(network, '') AS sources
FROM split
