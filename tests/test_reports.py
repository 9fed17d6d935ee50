import pytest

from storeflow.plans import reports
from tests.compare import assert_same

NAMES = ["orders_without_pii", "customers_blank_to_null", "revenue_by_state_status",
         "status_counts_by_customer", "category_qty_by_state", "customer_summary_long",
         "latest_order_versions", "latest_customer_versions", "top_shipping_cities",
         "monthly_status_pivot", "vip_orders_by_state", "rfm_segment_mix",
         "union_order_exports", "curated_from_latest", "summary_from_latest"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql, sf001)


def test_union_order_shards(spark, sf001):
    out = reports.union_order_shards(spark, sf001)
    assert out.columns[0] == "_source_relation"
    counts = {r[0]: r[1] for r in out.groupBy("_source_relation").count().collect()}
    docs = spark.read.parquet(f"{sf001}/order_docs.parquet").count()
    arch = spark.read.parquet(f"{sf001}/archived_orders.parquet").count()
    assert counts == {"landed_orders.archived_orders": arch, "landed_orders.order_docs": docs}
    assert "exported_at" in out.columns and "shipping_address" in out.columns


def test_union_order_shards_follows_the_given_folder(spark, sf001, sf0001):
    small = reports.union_order_shards(spark, sf0001).count()
    large = reports.union_order_shards(spark, sf001).count()
    again = reports.union_order_shards(spark, sf0001).count()
    assert small == again and large > small
