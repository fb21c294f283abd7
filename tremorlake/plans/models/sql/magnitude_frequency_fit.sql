WITH rounded AS (
    SELECT region, floor(10 * mag + 0.500001) AS t
    FROM feed_events WHERE isfinite(mag) AND mag >= 1 AND region IS NOT NULL
), thresholds AS (
    SELECT region, first(t ORDER BY n DESC, t) + 2 AS threshold
    FROM (SELECT region, t, count(*) AS n FROM rounded GROUP BY ALL) GROUP BY ALL
)
SELECT region, threshold / 10 AS completeness_mag, count(*) AS fit_count,
       log10(exp(1)) / ((avg(t) - threshold + 0.5) / 10) AS b_value,
       b_value / sqrt(fit_count) AS b_error, log10(fit_count) + b_value * completeness_mag AS a_value
FROM rounded JOIN thresholds USING (region) WHERE t >= threshold
GROUP BY region, threshold HAVING fit_count >= 10
