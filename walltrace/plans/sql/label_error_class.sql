WITH e AS (SELECT dataset, job_id, run_count, (req_walltime - used_walltime) / 3600.0 AS err FROM job_history)
SELECT dataset, job_id, run_count,
       CAST(CASE WHEN err < 0 THEN 0 WHEN err < 0.25 THEN 1 WHEN err < 1 THEN 2 WHEN err < 3 THEN 3
                 WHEN err < 7 THEN 4 WHEN err >= 7 THEN 5 END AS INTEGER) AS error_class,
       CAST(CASE WHEN err < 0 THEN 0 WHEN err >= 0 THEN 1 END AS INTEGER) AS binary_class
FROM e
