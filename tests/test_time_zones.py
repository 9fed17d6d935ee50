"""Results must not depend on the session time zone."""

import pytest

from storeflow.plans import calendar, core, history
from tests.compare import assert_same

JOBS = [(core.curated_orders_table, core.CURATED_ORDERS_SQL),
        (history.customer_segment_snapshot, history.CUSTOMER_SEGMENT_SNAPSHOT_SQL),
        (history.unified_order_history, history.UNIFIED_ORDER_HISTORY_SQL),
        (calendar.daily_order_revenue, calendar.DAILY_ORDER_REVENUE_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_results_in_another_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert_same(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
