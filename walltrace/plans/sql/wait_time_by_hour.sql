SELECT regexp_extract(dataset, '^[^_]*_[^_]*_(.*)$', 1) AS site, (ctime % 86400 // 3600)::INT AS hour, count(*) AS jobs,
       avg(start_time - qtime) AS avg_wait, avg((req_walltime - used_walltime) / 3600.0) AS avg_err_h
FROM job_history GROUP BY ALL
