WITH u AS (SELECT dataset, user_name, count(*) AS n FROM job_history GROUP BY 1, 2),
r AS (SELECT dataset, user_name,
             CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, user_name) AS INTEGER) AS user_rank FROM u)
SELECT j.dataset, j.job_id, j.run_count, j.user_name, r.user_rank
FROM job_history j JOIN r ON r.dataset = j.dataset AND r.user_name = j.user_name WHERE r.user_rank <= 10
