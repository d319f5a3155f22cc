WITH p AS (SELECT run_id, label, prediction FROM predictions WHERE prediction IS NOT NULL),
cls AS (SELECT run_id, label AS c FROM p UNION SELECT run_id, prediction FROM p),
s AS (
  SELECT cls.run_id, cls.c,
         (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.label = cls.c) AS support,
         (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.label = cls.c AND p.prediction = cls.c) AS tp,
         (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.prediction = cls.c) AS predicted
  FROM cls),
m AS (
  SELECT run_id, support, tp,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / CAST(predicted AS DOUBLE) END AS prec,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / CAST(support AS DOUBLE) END AS rec FROM s),
f AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM m)
SELECT run_id, CAST(sum(support) AS BIGINT) AS rows, sum(tp) / CAST(sum(support) AS DOUBLE) AS accuracy,
       sum(support * prec) / sum(support) AS weighted_precision,
       sum(support * rec) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f GROUP BY 1
