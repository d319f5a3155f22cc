SELECT dataset, job_id, run_count,
       CASE WHEN req_walltime IS NULL OR used_walltime IS NULL THEN NULL
            WHEN req_walltime = 0 THEN CASE WHEN used_walltime > 0 THEN 0.0 END
            ELSE (req_walltime - used_walltime) / CAST(req_walltime AS DOUBLE) END AS ratio_req,
       CASE WHEN req_walltime IS NULL OR used_walltime IS NULL THEN NULL
            WHEN used_walltime >= 60 THEN (req_walltime - used_walltime) / CAST(used_walltime AS DOUBLE)
            ELSE 0.0 END AS ratio_used
FROM job_history
