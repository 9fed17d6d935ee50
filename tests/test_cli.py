from storeflow.__main__ import jobs, main


def test_job_listing_covers_the_packaged_jobs(capsys):
    registry = jobs()
    for name in ("curated_orders_table", "customer_summary_table", "staging_checks",
                 "refresh_all", "streaming_latest_orders", "shipping_distance"):
        assert name in registry
    assert main(["list"]) == 0
    assert "staging_checks:" in capsys.readouterr().out


def test_run_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "histogram")
    assert main(["run", "order_amount_histogram", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf0001]) == 2
