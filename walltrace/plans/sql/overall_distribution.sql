WITH j AS (
  SELECT dataset,
         CASE WHEN e < 0 THEN 'underpred' WHEN e <= 0.25 THEN '0-15min' WHEN e <= 1 THEN '15min-1h'
              WHEN e <= 3 THEN '1h-3h' WHEN e <= 7 THEN '3h-7h' WHEN e > 7 THEN '>=7h' END AS bin
  FROM (SELECT dataset, (req_walltime - used_walltime) / 3600.0 AS e FROM job_history)),
d AS (SELECT DISTINCT dataset FROM j WHERE bin IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0-15min'), ('15min-1h'), ('1h-3h'), ('3h-7h'), ('>=7h'), ('underpred')) t(bin)),
c AS (SELECT dataset, bin, count(*) AS n FROM j WHERE bin IS NOT NULL GROUP BY 1, 2)
SELECT d.dataset, b.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS jobs
FROM d CROSS JOIN b LEFT JOIN c ON c.dataset = d.dataset AND c.bin = b.bin
