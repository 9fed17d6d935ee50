import pytest

from storeflow.plans import enrichment
from tests.compare import assert_same

NAMES = ["order_item_lines", "order_amount_reconciliation", "order_amount_histogram",
         "shipping_distance", "distance_by_ticket_band", "hit_url_parts", "hit_url_parameters",
         "utm_source_revenue"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    job = getattr(enrichment, name)
    sql = getattr(enrichment, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql, sf001)
