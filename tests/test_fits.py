from walltrace.operators import adapt


def test_adapted_rows_of_one_task_are_fitted_by_several(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(adapt.RandomForestClassifier, "fit", lambda self, rows: seen.append((rows.columns, rows.rdd.getNumPartitions())))
    rows = spark.range(0, 3000, 1, 1).selectExpr("id vec_id", "array(double(id)) features", "int(id % 3) label", "1.0D weight")
    adapt.fit_forest(rows)
    adapt.fit_forest(rows, weight_col="weight")
    assert seen == [(["label_d", "fvec"], 3), (["label_d", "fvec", "weight"], 3)]
