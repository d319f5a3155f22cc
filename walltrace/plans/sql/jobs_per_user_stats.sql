WITH u AS (SELECT dataset, user_name, count(*) AS n FROM job_history GROUP BY 1, 2)
SELECT dataset, CAST(count(*) AS BIGINT) AS users, avg(n) AS mean_jobs, CAST(max(n) AS BIGINT) AS max_jobs,
       CAST(min(n) AS BIGINT) AS min_jobs, stddev_pop(n) AS std_jobs
FROM u GROUP BY 1
