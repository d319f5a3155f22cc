WITH h AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM job_history))
SELECT i.dataset, i.job_id, i.run_count,
       CAST(count(j.job_id) AS BIGINT) AS cur_run_job,
       CAST(coalesce(sum(j.used_walltime), 0) AS BIGINT) AS cur_run_time,
       CAST(coalesce(sum(j.req_ncpus), 0) AS BIGINT) AS occupied_ncpus
FROM h i LEFT JOIN h j
  ON j.dataset = i.dataset AND j.user_name = i.user_name
 AND (j.qtime < i.qtime OR (j.qtime = i.qtime AND (j.job_id < i.job_id OR (j.job_id = i.job_id AND j.run_count < i.run_count))))
 AND i.qtime <= j.end_time
GROUP BY i.rid, i.dataset, i.job_id, i.run_count
