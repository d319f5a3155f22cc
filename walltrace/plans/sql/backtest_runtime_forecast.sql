WITH rows AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM job_history)
), sited AS (
  SELECT *, regexp_extract(dataset, '^[^_]*_[^_]*_(.*)$', 1) AS site FROM rows
), past AS (
  SELECT a.id, b.used_walltime,
         row_number() OVER (PARTITION BY a.id ORDER BY b.end_time DESC, b.job_id DESC, b.run_count DESC, b.used_walltime DESC) AS back
  FROM sited a JOIN sited b
    ON a.site = b.site AND a.user_name = b.user_name AND a.id <> b.id AND b.end_time <= a.qtime
), forecasts AS (
  SELECT id, avg(used_walltime) AS forecast FROM past WHERE back <= 2 GROUP BY id
)
SELECT dataset, count(*) AS jobs, count(forecast) AS forecast_jobs,
       avg(abs(req_walltime - used_walltime) / 3600.0) FILTER (forecast IS NOT NULL) AS request_mae_h,
       avg(abs(forecast - used_walltime) / 3600.0) AS forecast_mae_h,
       avg((used_walltime > req_walltime)::INT) FILTER (forecast IS NOT NULL) AS request_under_share,
       avg((used_walltime > forecast)::INT) AS forecast_under_share
FROM sited LEFT JOIN forecasts USING (id)
GROUP BY dataset
