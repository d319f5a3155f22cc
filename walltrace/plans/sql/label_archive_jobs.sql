WITH e AS (
  SELECT workload, JobID,
         CASE WHEN requested_time >= 0 AND run_time >= 0 THEN (requested_time - run_time) / 3600.0 END AS err
  FROM archive_jobs)
SELECT workload, JobID, err AS err_h,
       CAST(CASE WHEN err < 0 THEN 0 WHEN err < 0.25 THEN 1 WHEN err < 1 THEN 2 WHEN err < 3 THEN 3
                 WHEN err < 7 THEN 4 WHEN err >= 7 THEN 5 END AS INTEGER) AS error_class,
       CAST(CASE WHEN err < 0 THEN 0 WHEN err >= 0 THEN 1 END AS INTEGER) AS binary_class
FROM e
