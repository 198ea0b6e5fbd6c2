from telegrid.operators.columns import conform_columns, numeric_columns, preview, split_target


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, True, "a", 5.0)], "k long, x double, flag boolean, s string, NPWD2372 double")
    assert numeric_columns(df) == ["k", "x", "NPWD2372"]
    feats, target = split_target(df, "NPWD2372", keep=["k"])
    assert target.columns == ["k", "NPWD2372"] and "NPWD2372" not in feats.columns
    assert split_target(df.drop("NPWD2372"), "NPWD2372") is None
    c = conform_columns(df, ["y", "x"], keep=["k"])
    assert c.columns == ["k", "y", "x"] and c.first()["y"] == 0


def test_preview_is_earliest_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "bucket_start int")
    assert [r[0] for r in preview(df, 2).collect()] == [1, 2]
