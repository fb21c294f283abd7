-- uses: report_events
WITH years AS (
    SELECT year(date_time)::INTEGER AS event_year, count(*) AS n, min(mag) AS low, max(mag) AS high,
           quantile_cont(mag, 0.75) - quantile_cont(mag, 0.25) AS iqr
    FROM report_events GROUP BY ALL
), layouts AS (
    SELECT *, least(50, greatest(1, if(iqr = 0, floor(sqrt(n)),
                  ceil((high - low) / (2 * iqr * n ** (-1 / 3)) - 1e-9))))::INTEGER AS bins,
           if(low = high, 1, high - low) / bins AS width, if(low = high, low - 0.5, low) AS origin
    FROM years
), listed AS (
    SELECT *, origin + (bin_no - 1) * width AS bin_low, origin + bin_no * width AS bin_high
    FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin_no FROM layouts)
)
SELECT event_year, bin_no, bin_low, bin_high, count(mag) AS event_count,
       count(mag) / any_value(n * width) AS density
FROM listed LEFT JOIN report_events
  ON year(date_time) = event_year AND mag >= bin_low - 1e-9
 AND mag < if(bin_no = bins, 'infinity'::DOUBLE, bin_high - 1e-9)
GROUP BY ALL
