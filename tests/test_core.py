import pytest

from storeflow.plans import core
from tests.compare import assert_same

CASES = [
    ("land_order_docs", core.land_order_docs, core.LAND_ORDER_DOCS_SQL),
    ("land_customer_docs", core.land_customer_docs, core.LAND_CUSTOMER_DOCS_SQL),
    ("stage_orders", core.stage_orders_view, core.STAGE_ORDERS_SQL),
    ("stage_customers", core.stage_customers_view, core.STAGE_CUSTOMERS_SQL),
    ("curated_orders", core.curated_orders_table, core.CURATED_ORDERS_SQL),
    ("customer_summary", core.customer_summary_table, core.CUSTOMER_SUMMARY_SQL),
    ("staging_checks", core.staging_checks, core.STAGING_CHECKS_SQL),
    ("curated_checks", core.curated_checks, core.CURATED_CHECKS_SQL),
    ("order_report", core.order_report, core.ORDER_REPORT_SQL),
    ("customer_report", core.customer_report, core.CUSTOMER_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_preview_order(spark, sf001):
    import duckdb
    rows = core.staging_preview(spark, sf001).collect()
    assert len(rows) == 10
    all_ids = [r[0] for r in duckdb.connect().execute(
        f"SELECT order_id FROM '{sf001}/order_docs.parquet'").fetchall()]
    expected = sorted(all_ids, key=lambda s: (s is None, s.encode() if s else b""))[:10]
    assert [r.order_id for r in rows] == expected
