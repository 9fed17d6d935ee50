import pytest
from pyspark.sql import functions as F

from storeflow.plans import refresh as rf
from storeflow.plans.readers import newest_customer_versions, newest_order_versions
from storeflow.sources import tables
from tests.compare import assert_same


def test_refresh_matches_sql(spark, sf001):
    assert_same(rf.refresh_all(spark, sf001), rf.REFRESH_ALL_SQL, sf001)


def test_restart_matches_sql(spark, sf001):
    assert_same(rf.refresh_restart(spark, sf001), rf.REFRESH_RESTART_SQL, sf001)


@pytest.fixture()
def clean_sources(spark, sf001, tmp_path):
    """Copies of the collections with versions and bad rows removed, so staging passes."""
    orders = spark.read.parquet(f"{sf001}/order_docs.parquet")
    ok = ["pending", "processing", "completed", "cancelled", "refunded"]
    o = (newest_order_versions(orders).filter(F.col("order_id").isNotNull()
                                              & F.col("customer_id").isNotNull()
                                              & F.col("total_amount").isNotNull()
                                              & F.col("status").isin(ok)))
    c = newest_customer_versions(spark.read.parquet(f"{sf001}/customer_docs.parquet")).filter(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    o.write.parquet(str(tmp_path / "orders"))
    c.write.parquet(str(tmp_path / "customers"))
    return {"order_docs": str(tmp_path / "orders"), "customer_docs": str(tmp_path / "customers")}


@pytest.mark.parametrize("stop_after", rf.STEPS)
def test_resume_after_any_step_gives_same_report(spark, clean_sources, tmp_path, stop_after):
    wh_a, wh_b = str(tmp_path / "a"), str(tmp_path / "b")
    full = sorted(map(tuple, rf.refresh(spark, clean_sources, wh_a).collect()))
    with pytest.raises(rf.RefreshStopped):
        rf.refresh(spark, clean_sources, wh_b, stop_after=stop_after)
    resumed = sorted(map(tuple, rf.refresh(spark, clean_sources, wh_b).collect()))
    assert resumed == full
    assert all(r[4] in ("pass", "error") for r in full)
    for name in ("curated_orders", "curated_customers_summary"):
        a = tables.read_published(spark, f"{wh_a}/curated", name).drop("_transformed_at")
        b = tables.read_published(spark, f"{wh_b}/curated", name).drop("_transformed_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_staging_keeps_previous_curated_tables(spark, clean_sources, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    rf.refresh(spark, clean_sources, wh, run_ts="2025-01-01 06:00:00")
    before = tables.latest_version(spark, f"{wh}/curated", "curated_orders")
    dirty = {"order_docs": f"{sf001}/order_docs.parquet",
             "customer_docs": f"{sf001}/customer_docs.parquet"}
    report = rf.refresh(spark, dirty, wh, run_ts="2025-01-02 06:00:00").collect()
    assert any(r.status == "error" for r in report[:8])
    assert all(r.status == "skipped" and r.failures is None for r in report[8:])
    assert tables.latest_version(spark, f"{wh}/curated", "curated_orders") == before


def test_rerun_same_run_changes_nothing(spark, clean_sources, tmp_path):
    wh = str(tmp_path / "wh")
    first = rf.refresh(spark, clean_sources, wh).collect()
    v1 = tables.latest_version(spark, f"{wh}/curated", "curated_orders")
    second = rf.refresh(spark, clean_sources, wh).collect()
    assert first == second
    assert tables.latest_version(spark, f"{wh}/curated", "curated_orders") == v1


def test_partial_write_is_invisible(spark, tmp_path):
    root = str(tmp_path / "t")
    committed = tables.publish_table(spark.range(5), root, "x")
    # an uncommitted folder of a later version, as left by a crashed writer
    spark.range(100).write.parquet(f"{root}/x/v-{committed}-later")
    assert tables.read_published(spark, root, "x").count() == 5
    second = tables.publish_table(spark.range(7), root, "x")
    assert second > committed and tables.read_published(spark, root, "x").count() == 7
    assert tables.read_published(spark, root, "x", committed).count() == 5


def test_resumed_run_keeps_to_its_own_data(spark, clean_sources, tmp_path):
    wh, later = str(tmp_path / "wh"), dict(clean_sources, order_docs=str(tmp_path / "fewer"))
    orders = spark.read.parquet(clean_sources["order_docs"])
    orders.limit(5).write.parquet(later["order_docs"])
    with pytest.raises(rf.RefreshStopped):
        rf.refresh(spark, clean_sources, wh, run_ts="2025-02-01 06:00:00", stop_after="staging_checks")
    rf.refresh(spark, later, wh, run_ts="2025-02-02 06:00:00")
    assert tables.read_published(spark, f"{wh}/curated", "curated_orders").select("order_id").distinct().count() == 5
    rf.refresh(spark, clean_sources, wh, run_ts="2025-02-01 06:00:00")
    found = tables.read_published(spark, f"{wh}/curated", "curated_orders")
    assert found.select("order_id").distinct().count() == orders.select("order_id").distinct().count()
