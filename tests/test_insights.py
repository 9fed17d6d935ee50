import pytest

from storeflow.plans import insights
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["customer_cohort_value", "depot_daily_load",
                                  "order_status_transitions", "session_conversion_funnel",
                                  "repeat_purchase_interval"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(insights, name)(spark, sf001), getattr(insights, name.upper() + "_SQL"),
                sf001)
