WITH files AS (
    SELECT file_id,
           [line FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
            IF regexp_matches(line, '\S')] AS lines
    FROM catalog_exports
), records AS (
    SELECT file_id, row_no,
           [regexp_replace(field, '(?s)^"(.*)"$', '\1').replace('""', '"')
                .regexp_replace('^\s+|\s+$', '', 'g')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
          FROM files)
)
SELECT file_id, row_no::INTEGER AS row_no,
       fields[list_position(head, 'UTC Time')] AS utc_time,
       fields[list_position(head, 'Mag')] AS mag,
       fields[list_position(head, 'Lat')] AS lat,
       fields[list_position(head, 'Long')] AS lon,
       fields[list_position(head, 'Depth')] AS depth,
       fields[list_position(head, 'Network')] AS network
FROM records JOIN (SELECT file_id, fields AS head FROM records WHERE row_no = 0) USING (file_id)
WHERE row_no > 0
