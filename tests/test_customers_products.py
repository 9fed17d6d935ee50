"""Customer, product and cutover jobs against SQL and against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeflow.operators.distribution import exact_medians, with_number_below
from storeflow.operators.periods import with_period_on
from storeflow.plans import customers, cutover, products
from storeflow.sources.generate import synthetic_customers
from tests.compare import assert_same

JOBS = [(customers, "segment_at_purchase"), (customers, "rfm_scores"), (customers, "retention_by_cohort"),
        (customers, "processing_hours_by_state"), (products, "product_sales_summary"),
        (products, "products_bought_together"), (cutover, "archived_vs_current_overlap"), (cutover, "cutover_signoff")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("module, name", JOBS)
def test_matches_sql(spark, sf001, module, name):
    assert_same(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001)


def test_period_on_a_day(spark):
    periods = spark.createDataFrame([
        (1, "a", "old", "2024-01-01", "2024-06-01"),
        (2, "a", "inner", "2024-02-10", "2024-02-20"),  # inside the first one, which then counts again
        (3, "a", "tie", "2024-02-10", "2024-02-12"),
        (4, "a", None, "2024-07-01", None),             # still open, without a segment
        (5, "a", "empty", "2024-03-05", "2024-03-05"),
        (6, "a", "reversed", "2024-03-09", "2024-03-01"),
        (7, "a", "never", None, "2025-01-01"),
        (8, "b", "other", "2020-01-01", None),
    ], "id long, k string, segment string, f string, t string").select(
        "id", "k", "segment", F.col("f").cast("date").alias("f"), F.col("t").cast("date").alias("t"))
    wanted = {("a", "2023-12-31"): None, ("a", "2024-01-01"): 1, ("a", "2024-02-11"): 3, ("a", "2024-02-12"): 2,
              ("a", "2024-02-20"): 1, ("a", "2024-03-05"): 1, ("a", "2024-06-01"): None, ("a", "2024-12-31"): 4,
              ("b", "2024-02-11"): 8, ("c", "2024-02-11"): None, (None, "2024-02-11"): None, ("a", None): None}
    asked = spark.createDataFrame(2 * list(wanted), "k string, d string").withColumn("day", F.col("d").cast("date"))
    found = with_period_on(asked, periods, "k", "day", "f", "t", "id", ["id", "segment"])
    assert found.columns == ["k", "d", "day", "id", "segment"]
    got = found.collect()
    assert len(got) == 2 * len(wanted) and all(r.id == wanted[r.k, r.d] for r in got)
    assert with_period_on(asked.where("false"), periods, "k", "day", "f", "t", "id", ["id"]).count() == 0


def test_ranks_and_medians(spark):
    values = [None, 1, 1, 1, 1, 1, 2, 7, 7, 9]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    below = {r.v: r.n for r in with_number_below(df, "v", "n").collect()}
    assert below == {None: 0, 1: 1, 2: 6, 7: 7, 9: 9}
    groups = spark.createDataFrame(
        [("odd", 3.0), ("odd", 1.0), ("odd", 50.0), ("even", 1.0), ("even", 2.0), ("even", 2.0), ("even", 9.0),
         ("two", -1.0), ("two", 4.0), ("none", None), (None, 6.0), ("many", 5.0), *[("many", 8.0)] * 40], "g string, v double")
    assert rows(exact_medians(groups, ["g"], "v")) == sorted(
        [("odd", 3.0), ("even", 2.0), ("two", 1.5), (None, 6.0), ("many", 8.0)], key=repr)


def test_scores_of_few_customers(spark):
    day = dt.datetime(2024, 5, 1)
    orders = spark.createDataFrame(
        [("a", day, 10.0), ("a", day + dt.timedelta(1), 5.0), ("b", day, 15.0), ("c", None, None), (None, day, 99.0)],
        "customer_id string, created_at timestamp_ntz, total_amount double")
    scores = {r.customer_id: tuple(r)[4:] for r in customers.score_customers(orders).collect()}
    # a and b spent the same; b and c ordered once.
    assert scores == {"a": (4, 4, 2), "b": (2, 1, 2), "c": (1, 1, 1)}


def test_products_of_few_orders(spark):
    item = "struct<product_id string, name string, qty int, price double>".replace(" string", ": string").replace(
        " int", ": int").replace(" double", ": double")
    orders = spark.createDataFrame(
        [("1", [("p", "x", 2, 10.0), ("p", "x", None, 3.0), ("q", "y", 1, None)]), ("2", [("p", "x", 1, 4.0), (None, "z", 5, 5.0)]),
         ("3", []), ("4", None)], f"order_id string, items array<{item}>")
    catalogue = spark.createDataFrame([("p", "Bule", None, 9.0), ("r", "Quadro", "casa", 1.0)],
                                      "product_id string, name string, category string, list_price double")
    assert rows(products.summarise_products(orders, catalogue)) == [
        ("p", "Bule", None, 9.0, 2, 3, 24.0, 8.0), ("q", None, None, None, 1, 1, 0.0, None), ("r", "Quadro", "casa", 1.0, 0, 0, 0.0, None)]
    baskets = spark.createDataFrame([(["b", "a"],), (["a", "b", "c"],), (["c"],), ([],), (None,), (["a"],)], "basket array<string>")
    assert rows(products.pair_lift(baskets, "basket")) == [("a", "b", 2, 2 * 4 / 6), ("a", "c", 1, 4 / 6), ("b", "c", 1, 1.0)]


def test_sign_off_takes_a_filter_for_either_side(spark):
    a = spark.createDataFrame([("1", "x", 5), ("2", "x", 6), ("9", None, 1)], "order_id string, customer_id string, amount int")
    b = spark.createDataFrame([("1", "x", 5), ("2", "x", 7), ("3", "y", 1)], "order_id string, customer_id string, amount int")
    failures = {r.check: r.failures for r in cutover.sign_off(a, b).collect()}
    assert failures == {"equal_rowcount": 0, "relationships": 1, "cardinality_equality": 2, "equality": 4}
    assert {r.status for r in cutover.sign_off(a, b, "order_id = '1'", "order_id = '1'").collect()} == {"pass"}
    one_sided = {r.check: r.failures for r in cutover.sign_off(a, b, where_b="order_id = '1'").collect()}
    assert one_sided == {"equal_rowcount": 2, "relationships": 2, "cardinality_equality": 3, "equality": 4}


@pytest.mark.parametrize("n, rate, unique", [(100, 0.07, 93), (10, 0.99, 1), (7, 0.0, 7)])
def test_number_of_repeated_customer_ids(spark, n, rate, unique):
    made = synthetic_customers(spark, n, duplicate_rate=rate)
    assert made.count() == n and made.select("customer_id").distinct().count() == unique
    assert rows(made.repartition(3)) == rows(synthetic_customers(spark, n, duplicate_rate=rate))
    for r in made.collect():
        assert r.email.split("@")[0] == r.name.lower().replace(" ", ".") and r.phone.startswith("+55 11 9")
