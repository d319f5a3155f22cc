WITH j AS (
  SELECT workload, queue_number,
         CASE WHEN e < 0 THEN 'underpred' WHEN e < 0.25 THEN '0-15min' WHEN e < 1 THEN '15min-1h'
              WHEN e < 3 THEN '1h-3h' WHEN e < 7 THEN '3h-7h' ELSE '>=7h' END AS bin
  FROM (SELECT workload, queue_number, (requested_time - run_time) / 3600.0 AS e FROM archive_jobs
        WHERE requested_time >= 0 AND run_time >= 0)),
v AS (SELECT workload, queue_number, count(*) AS total FROM j GROUP BY 1, 2),
b AS (SELECT * FROM (VALUES ('0-15min'), ('15min-1h'), ('1h-3h'), ('3h-7h'), ('>=7h'), ('underpred')) t(bin)),
c AS (SELECT workload, queue_number, bin, count(*) AS n FROM j GROUP BY 1, 2, 3)
SELECT v.workload, v.queue_number, b.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS jobs,
       coalesce(c.n, 0) / CAST(v.total AS DOUBLE) AS share
FROM v CROSS JOIN b LEFT JOIN c ON c.workload = v.workload AND c.queue_number = v.queue_number AND c.bin = b.bin
