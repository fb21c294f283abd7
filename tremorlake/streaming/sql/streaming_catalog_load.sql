-- uses: page_events
FROM page_events UNION ALL FROM catalog_events ANTI JOIN page_events USING (id)
