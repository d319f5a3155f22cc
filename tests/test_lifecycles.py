"""Live job states against a plain reading of made-up log lines."""

import random
from datetime import datetime, timezone

from walltrace.streaming import lifecycle


def stamp(t):
    return datetime.fromtimestamp(t, timezone.utc).strftime("%m/%d/%Y %H:%M:%S")


def made_up_records(seed=3, n=400):
    rng = random.Random(seed)
    return [(rng.choice(["a", "b"]), rng.choice("QSEDRLQSQS"), str(rng.randrange(40)), rng.choice([None, "srv.x"]),
             1_700_000_000 + rng.randrange(50), rng.choice(["one", "two", None])) for _ in range(n)]


def plainly(records):
    jobs = {}
    for site, kind, job, server, time, queue in records:
        if kind in "QSEDR":
            jobs.setdefault((site, server, job), []).append((kind, time, queue))
    for key, seen in jobs.items():
        at = {k: sorted(t for kind, t, _ in seen if kind == k) for k in "QSEDR"}
        names = [q for kind, t, q in seen if kind == "Q" and t == at["Q"][-1] and q]
        first = {k: v[0] if v else None for k, v in at.items()}
        running = at["S"] and not any(t >= at["S"][-1] for t in at["R"])
        state = "ended" if at["E"] else "deleted" if at["D"] else "running" if running else "waiting"
        left = first["S"] if at["S"] else first["D"]
        wait = left - first["Q"] if left is not None and at["Q"] else None
        yield (*key, min(names, default=None), first["Q"], first["S"], at["E"][-1] if at["E"] else None, first["D"],
               len(set(at["R"])), state, wait)


def as_lines(spark, records, first=0):
    rows = [(f"{site}/day", first + i, f"{stamp(time)};{kind};{job}{'.' + server if server else ''};"
             + ("user=u " + (f"queue={queue}" if queue else "")), datetime(2024, 1, 1))
            for i, (site, kind, job, server, time, queue) in enumerate(records)]
    return spark.createDataFrame([*rows, ("a/day", -1, "torn line", datetime(2024, 1, 1))],
                                 "log_file string, line_no long, value string, arrived_at timestamp")


def test_states_survive_batches_restarts_and_repeats(spark, tmp_path):
    records = made_up_records()
    want = sorted(plainly(records), key=str)
    assert {row[9] for row in want} == {"ended", "deleted", "running", "waiting"}
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for part in (records[250:], records[:100], records[50:250]):
        as_lines(spark, part).coalesce(1).write.mode("append").parquet(landing)
        lifecycle.run_lifecycles(spark, landing, out, checkpoint)
    assert sorted(map(tuple, lifecycle.lifecycle_table(spark, out).collect()), key=str) == want
    assert sorted(map(tuple, lifecycle.job_lifecycles(as_lines(spark, records)).collect()), key=str) == want
