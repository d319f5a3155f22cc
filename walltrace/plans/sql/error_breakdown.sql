WITH j AS (
  SELECT dataset, queue AS value,
         CASE WHEN e < 0 THEN 'underpred' WHEN e < 0.25 THEN '0-15min' WHEN e < 1 THEN '15min-1h'
              WHEN e < 3 THEN '1h-3h' WHEN e < 7 THEN '3h-7h' WHEN e >= 7 THEN '>=7h' END AS bin
  FROM (SELECT dataset, queue, (req_walltime - used_walltime) / 3600.0 AS e FROM job_history)
  WHERE queue IS NOT NULL),
v AS (SELECT dataset, value, count(*) AS total FROM j GROUP BY 1, 2),
b AS (SELECT * FROM (VALUES ('0-15min'), ('15min-1h'), ('1h-3h'), ('3h-7h'), ('>=7h'), ('underpred')) t(bin)),
c AS (SELECT dataset, value, bin, count(*) AS n FROM j GROUP BY 1, 2, 3)
SELECT v.dataset, v.value, b.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS jobs,
       coalesce(c.n, 0) / CAST(v.total AS DOUBLE) AS share
FROM v CROSS JOIN b LEFT JOIN c ON c.dataset = v.dataset AND c.value = v.value AND c.bin = b.bin
