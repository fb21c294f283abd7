-- uses: catalog_delta_stage
FROM catalog_delta_stage UNION ALL FROM catalog_events ANTI JOIN catalog_delta_stage USING (id)
