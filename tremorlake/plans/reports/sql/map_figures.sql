-- uses: region_stats
SELECT region, event_count, min_mag, max_mag, mean_mag, activity_rank,
       '<b>Region: </b>' || region || '<br> <b>Count: </b>' || event_count
           || '<br> <b>Maximum Magnitude: </b>' || max_mag || '<br>' AS tooltip
FROM region_stats WHERE event_year = 2020
