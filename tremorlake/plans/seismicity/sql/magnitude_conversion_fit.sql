-- uses: candidate_pairs
WITH exclusive AS (
    SELECT lower(mag_type) AS mag_type, feed_mag AS x, local_mag AS y FROM candidate_pairs
    QUALIFY count(*) OVER (PARTITION BY feed_id) = 1 AND count(*) OVER (PARTITION BY local_id) = 1
), fitted AS (
    SELECT *, regr_slope(y, x) OVER same_type AS slope, regr_intercept(y, x) OVER same_type AS intercept
    FROM exclusive WHERE isfinite(x) AND isfinite(y) AND mag_type IS NOT NULL
    WINDOW same_type AS (PARTITION BY mag_type)
)
SELECT mag_type, count(*) AS pair_count, any_value(slope) AS slope,
       any_value(intercept) AS intercept,
       sqrt(avg((y - fitted.intercept - fitted.slope * x) ** 2)) AS rmse
FROM fitted GROUP BY mag_type HAVING count(*) >= 5 AND count(DISTINCT x) > 1
