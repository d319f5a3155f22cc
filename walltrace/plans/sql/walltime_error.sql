SELECT dataset, job_id, run_count,
       (req_walltime - used_walltime) / 3600.0 AS err_h,
       req_walltime / 3600.0 AS req_hours,
       used_walltime / 3600.0 AS used_hours,
       CAST(req_walltime - used_walltime AS BIGINT) AS est_error_s,
       CAST(CASE WHEN etime IS NULL OR qtime IS NULL THEN NULL ELSE greatest(etime - qtime, 0) END AS BIGINT) AS wait_s
FROM job_history
