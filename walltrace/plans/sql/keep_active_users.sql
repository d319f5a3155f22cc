WITH u AS (SELECT dataset, user_name, count(*) AS user_jobs FROM job_history GROUP BY 1, 2 HAVING count(*) > 100)
SELECT j.dataset, j.job_id, j.run_count, j.user_name, CAST(u.user_jobs AS BIGINT) AS user_jobs
FROM job_history j JOIN u ON u.dataset = j.dataset AND u.user_name = j.user_name
