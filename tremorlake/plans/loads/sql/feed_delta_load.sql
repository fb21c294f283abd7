-- uses: feed_delta_stage
WITH changed AS (FROM feed_delta_stage ANTI JOIN feed_events USING (id, updated_datetime))
FROM changed UNION ALL FROM feed_events ANTI JOIN changed USING (id)
