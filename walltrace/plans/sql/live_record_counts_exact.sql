WITH timed AS (
  SELECT split_part(log_file, '/', 1) AS site, arrived_at, string_split(value, ';')[2] AS record_type,
         try_strptime(split_part(value, ';', 1), '%m/%d/%Y %H:%M:%S') AS t
  FROM acct_lines WHERE trim(value) <> ''
), known AS (
  SELECT * FROM timed WHERE t IS NOT NULL
), judged AS (
  SELECT *, max(t) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
  FROM known
)
SELECT site, date_trunc('hour', t) AS hour_start, record_type, count(*) AS records
FROM judged WHERE newest IS NULL OR t >= newest - INTERVAL 6 HOUR
GROUP BY ALL
