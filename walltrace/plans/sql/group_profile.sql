SELECT dataset, user_name AS group_value, CAST(count(*) AS BIGINT) AS jobs,
       avg((req_walltime - used_walltime) / 3600.0) AS mean_err_h
FROM job_history WHERE user_name IS NOT NULL GROUP BY 1, 2
