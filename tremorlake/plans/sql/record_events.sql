-- The distinct feed records with timestamps, and with NaN as null. NaN is looked for as text,
-- because DuckDB may answer isnan() from Parquet statistics, which leave it out.
SELECT DISTINCT * EXCLUDE (mag, lat, lon, depth),
       nullif(COLUMNS('^(mag|lat|lon|depth)$')::VARCHAR, 'nan')::DOUBLE,
       make_timestamp(floor(time_ms / 1000)::BIGINT * 1000000) AS date_time,
       make_timestamp(floor(updated_ms / 1000)::BIGINT * 1000000) AS updated_datetime
FROM feed_records
