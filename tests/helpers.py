import math

import duckdb

TABLES = ["acct_lines", "log_files", "job_history", "archive_jobs", "feature_vectors",
          "predictions", "site_params"]


def duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(str(x) for x in r))


def assert_same_rows(spark_rows, duck_rows, tol=1e-6):
    a = normalise([tuple(r) for r in spark_rows])
    b = normalise(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
