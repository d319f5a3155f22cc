WITH u AS (SELECT dataset, user_name, count(*) AS jobs FROM job_history GROUP BY 1, 2),
r AS (SELECT dataset, user_name, jobs, CAST(rank() OVER (PARTITION BY dataset ORDER BY jobs DESC) AS INTEGER) AS rank FROM u)
SELECT dataset, user_name, CAST(jobs AS BIGINT) AS jobs, rank FROM r WHERE rank <= 10
