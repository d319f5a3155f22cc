WITH a AS (
  SELECT dataset, upper(regexp_replace(account, '^[\s"]+|[\s"]+$', '', 'g')) AS account,
         greatest(coalesce(req_walltime - used_walltime, 0), 0) * coalesce(used_ncpus, 0) AS w
  FROM job_history WHERE account IS NOT NULL),
g AS (SELECT dataset, account, count(*) AS jobs, sum(w) / 3600.0 AS wasted_core_hours FROM a GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY dataset ORDER BY wasted_core_hours DESC) AS INTEGER) AS rank FROM g)
SELECT dataset, account, CAST(jobs AS BIGINT) AS jobs, wasted_core_hours, rank FROM r WHERE rank <= 10
