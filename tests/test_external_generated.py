import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from storeflow.plans import generated, readers
from storeflow.plans.core import CURATED_ORDERS_SQL
from storeflow.sources.generate import synthetic_orders


def test_synthetic_orders_invariants(spark, sf0001):
    n = 500
    df = generated.synthetic_orders(spark, sf0001, n=n, seed=7, as_of="2025-01-01 00:00:00")
    rows = df.collect()
    assert len(rows) == n
    assert len({r.order_id for r in rows}) == n
    as_of = dt.datetime(2025, 1, 1)
    customers = {(r.customer_id, r.name, r.email) for r in
                 spark.read.parquet(f"{sf0001}/customer_docs.parquet").collect()}
    for r in rows:
        assert (r.customer_id, r.customer_name, r.customer_email) in customers
        assert r.status in ("completed", "processing", "cancelled") and r.currency == "BRL"
        assert 1 <= len(r.items) <= 3
        for it in r.items:
            assert 1 <= it.qty <= 5 and 20 <= it.price <= 1500
            assert round(it.price, 2) == it.price
        assert abs(r.total_amount - round(sum(i.qty * i.price for i in r.items), 2)) < 1e-9
        assert dt.timedelta(days=1) <= as_of - r.created_at <= dt.timedelta(days=30)
        hours = (r.updated_at - r.created_at) / dt.timedelta(hours=1)
        assert hours == int(hours) and 1 <= hours <= 72
        assert r.shipping_address.state and r.shipping_address.zip


def key(r):
    return r.order_id


def test_synthetic_orders_repeatable_across_partitionings(spark, sf0001):
    customers = spark.read.parquet(f"{sf0001}/customer_docs.parquet")
    a = synthetic_orders(spark, customers.repartition(1), 300, seed=3)
    b = synthetic_orders(spark, customers.repartition(7), 300, seed=3)
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    c = synthetic_orders(spark, customers, 300, seed=4)
    assert sorted(a.collect(), key=key) != sorted(c.collect(), key=key)


def test_synthetic_orders_need_customers(spark, sf0001):
    empty = spark.read.parquet(f"{sf0001}/customer_docs.parquet").filter(F.lit(False))
    with pytest.raises(ValueError):
        synthetic_orders(spark, empty, 10)
