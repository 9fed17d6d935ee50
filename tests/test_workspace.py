from storeflow.workspace import cut_lineage, run_folder, work_root


def test_work_root_is_the_shared_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert work_root(spark) == expected
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(expected + "/job-") and first != second


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
