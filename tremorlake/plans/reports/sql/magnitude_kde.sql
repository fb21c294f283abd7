-- uses: report_events
WITH years AS (
    SELECT year(date_time)::INTEGER AS event_year, count(*) AS n, min(mag) AS low, max(mag) AS high,
           stddev_samp(mag) * count(*) ** -0.2 AS h
    FROM report_events GROUP BY ALL HAVING count(DISTINCT mag) > 1
), points AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * (point_no - 1) / 199 AS x
    FROM years, generate_series(1, 200) AS numbers(point_no)
), curve AS (
    SELECT event_year, point_no::INTEGER AS point_no, x,
           sum(exp(-(((x - mag) / h) ** 2) / 2) / (n * h * sqrt(2 * pi()))) AS density
    FROM points JOIN report_events ON year(date_time) = event_year GROUP BY ALL
)
SELECT event_year, point_no, x AS mag, if(density < 1e-12, 0, density) AS density FROM curve
