WITH jobs AS (
  SELECT *, regexp_extract(dataset, '^[^_]*_[^_]*_(.*)$', 1) AS workload,
         map_extract(extra, 'group')[1] AS group_name, map_extract(extra, 'jobname')[1] AS job_name
  FROM (SELECT DISTINCT * FROM job_history)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY workload ORDER BY qtime, job_id, run_count, record_time) AS place FROM jobs
), firsts AS (
  SELECT *, min(place) OVER (PARTITION BY workload, user_name) AS first_user,
         min(place) OVER (PARTITION BY workload, group_name) AS first_group,
         min(place) OVER (PARTITION BY workload, job_name) AS first_name,
         min(place) OVER (PARTITION BY workload, queue) AS first_queue
  FROM placed
)
SELECT place AS "JobID", workload, qtime - min(qtime) OVER (PARTITION BY workload) AS submit_time,
       coalesce(greatest(start_time - qtime, 0), -1)::DOUBLE AS wait_time,
       coalesce(used_walltime, -1)::DOUBLE AS run_time,
       coalesce(used_ncpus, -1) AS allocated_procs,
       coalesce(used_cput / nullif(used_ncpus, 0), -1)::DOUBLE AS avg_cpu_time,
       coalesce(used_mem, -1)::DOUBLE AS used_memory,
       coalesce(req_ncpus, -1) AS requested_procs,
       coalesce(req_walltime, -1)::DOUBLE AS requested_time,
       coalesce(req_mem, -1)::DOUBLE AS requested_memory,
       (exit_status IS NOT NULL AND exit_status = 0)::BIGINT AS status,
       CASE WHEN user_name IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY workload, user_name IS NULL ORDER BY first_user) END AS user_id,
       CASE WHEN group_name IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY workload, group_name IS NULL ORDER BY first_group) END AS group_id,
       CASE WHEN job_name IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY workload, job_name IS NULL ORDER BY first_name) END AS executable,
       CASE WHEN queue IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY workload, queue IS NULL ORDER BY first_queue) END AS queue_number,
       -1 AS partition_number, -1 AS preceding_job, -1 AS think_time
FROM firsts
