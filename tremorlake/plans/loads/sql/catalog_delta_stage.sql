-- uses: page_events
SELECT * FROM page_events
WHERE date_time::DATE <= '2020-10-20'
  AND date_time >= (SELECT coalesce(date_trunc('minute', max(date_time)), '-infinity')
                    FROM catalog_events)
