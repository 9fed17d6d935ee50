import pytest

from storeflow.plans import checks
from tests.compare import assert_same

NAMES = ["banned_status_values", "negative_amounts", "update_before_create",
         "blank_customer_emails", "states_without_zip", "single_currency_states",
         "zip_fill_rate", "order_recency", "repeated_order_versions", "orphan_orders",
         "curated_rowcount_match", "fewer_customers_than_orders", "customer_id_cardinality",
         "staged_vs_latest_equality", "hit_sequence_gaps", "segment_period_overlaps",
         "landed_columns_match", "raw_order_checks", "quarantine_bad_orders"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    job = getattr(checks, name)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql, sf001)
