-- uses: candidate_pairs
SELECT feed_id, local_id, time_gap_s, round(1000 * km)::BIGINT AS distance_m, feed_mag, local_mag
FROM candidate_pairs
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY abs(time_gap_s), distance_m, local_id) = 1
    AND row_number() OVER (PARTITION BY local_id ORDER BY abs(time_gap_s), distance_m, feed_id) = 1
