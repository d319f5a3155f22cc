"""Job CSV files with differing columns, with values made up for the tests."""

from walltrace.operators import tables
from walltrace.plans import jobs
from walltrace.sources import csv_files


def test_values_and_columns_survive(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "2023_03_alba.csv").write_text(
        'queue,job_id,req_mem,unknown,req_walltime\n'
        '"a ""quoted"", name\r\nover lines",007,1.5e3,x,60\n'
        ' padded ,8,,y,61.0\n'
        ',9,7,z,\n', newline="")
    (folder / "2023_04_brio.csv").write_text('job_id,user_name\n1,"é"\n1,"é"\n')
    (folder / "empty.csv").write_text("")
    (folder / "2023_05_cora.csv").write_text("job_id,queue\n")
    got = jobs.import_job_csvs(spark, str(folder), str(tmp_path / "out"))
    rows = sorted(((r["dataset"], r["job_id"], r["queue"], r["req_mem"], r["req_walltime"], r["user_name"], r["sel_mem"])
                   for r in got.collect()), key=str)
    assert rows == [("2023_03_alba", "007", 'a "quoted", name\r\nover lines', 1500.0, 60, "0", 0.0),
                    ("2023_03_alba", "8", " padded ", None, 61, "0", 0.0),
                    ("2023_03_alba", "9", None, 7.0, None, "0", 0.0),
                    ("2023_04_brio", "1", "0", 0.0, 0, "é", 0.0), ("2023_04_brio", "1", "0", 0.0, 0, "é", 0.0)]


def test_tasks_share_a_file_unless_values_hold_line_breaks(spark, tmp_path):
    rows = [(str(i), f'say ""{i}"", twice') for i in range(2000)]
    text = "job_id,queue\n" + "".join(f'{i},"{q}"\n' for i, q in rows)
    (tmp_path / "long.csv").write_text(text)
    (tmp_path / "broken.csv").write_text(text.replace("queue", "account").replace(", twice", ",\n twice"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = {t.columns[2]: (t.rdd.getNumPartitions(), sorted((r["job_id"], r[2]) for r in t.collect()))
                 for t in csv_files.csv_tables(spark, str(tmp_path))}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    values = sorted((i, q.replace('""', '"')) for i, q in rows)
    assert found["queue"][0] > 1 and found["queue"][1] == values
    assert found["account"] == (1, [(i, q.replace(", twice", ",\n twice")) for i, q in values])


def test_union_of_all_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n long, name string")
    b = spark.createDataFrame([("7", [1]), ("no", None)], "n string, parts array<int>")
    got = tables.align_schemas([a, b])
    assert got.columns == ["n", "name", "parts"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "x", None), (7, "0", [1]), (None, "0", None)], key=str)
