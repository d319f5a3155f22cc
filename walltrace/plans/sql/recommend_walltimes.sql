WITH rows AS (
  SELECT *, regexp_extract(dataset, '^[^_]*_[^_]*_(.*)$', 1) AS site,
         regexp_replace(coalesce(extra['jobname'], ''), '[0-9]+', '#', 'g') AS family
  FROM (SELECT DISTINCT * FROM job_history)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY site, user_name, family) AS n,
         count(*) OVER (PARTITION BY site, user_name, family ORDER BY used_walltime) AS covered
  FROM rows
), advised AS (
  SELECT site, user_name, family, min(used_walltime) AS advised_s FROM ranked WHERE covered * 100 >= n * 95 GROUP BY ALL
)
SELECT site, user_name, family, count(*) AS jobs, any_value(advised_s) AS advised_s,
       count(*) FILTER (used_walltime >= req_walltime) AS limit_jobs, avg(req_walltime) AS avg_request_s,
       sum((req_walltime - advised_s) * coalesce(used_ncpus, 0)) / 3600.0 AS freed_core_hours
FROM rows JOIN advised USING (site, user_name, family) GROUP BY ALL
