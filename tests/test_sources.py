"""Readers, landing and generated documents on small files the tests write."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F
from storeflow.plans.staging import stage_orders
from storeflow.sources.collections import read_collection
from storeflow.sources.generate import synthetic_customers
from storeflow.sources.schemas import ORDER_DOC
from storeflow.sources.tables import land_full_refresh, read_published


def test_json_collection_with_missing_fields_and_extended_dates(spark, tmp_path):
    # made-up order documents as a document store would export them
    docs = [{"_id": {"$oid": "a1"}, "order_id": "ORD-1", "status": "completed",
             "total_amount": 99.995, "items": [{"product_id": "P1", "qty": 2, "price": 10.5}],
             "shipping_address": {"city": "Campo Verde", "state": "RS"},
             "created_at": {"$date": "2024-08-03T07:05:00"}},
            {"_id": {"$oid": "a2"}, "order_id": "ORD-2", "status": None}]
    path = tmp_path / "orders.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    raw = read_collection(spark, str(path), ORDER_DOC, format="json")
    staged = stage_orders(raw, "2025-01-01 00:00:00").orderBy("order_id").collect()
    assert staged[0].total_amount == decimal.Decimal("100.00")
    assert staged[0].order_created_at == dt.datetime(2024, 8, 3, 7, 5)
    assert staged[0].shipping_zip is None and staged[0].shipping_city == "Campo Verde"
    assert staged[1].shipping_city is None and staged[1].items_raw is None
    assert raw.orderBy("order_id").first()["_id"] == "a1"


def test_json_that_does_not_fit_stops_the_read(spark, tmp_path):
    # made-up lines: a blank one is skipped, a word in place of a time is an error
    path = tmp_path / "orders.json"
    path.write_text('{"order_id": "ORD-1"}\n\n')
    assert read_collection(spark, str(path), ORDER_DOC, format="json").count() == 1
    path.write_text('{"order_id": "ORD-1"}\n{"order_id": "ORD-2", "created_at": "soon"}\n')
    with pytest.raises(Exception, match="does not fit the schema"):
        read_collection(spark, str(path), ORDER_DOC, format="json").count()


def test_address_as_map_or_json_text(spark):
    base = spark.createDataFrame([("ORD-1",)], "order_id string")
    for address in (F.create_map(F.lit("city"), F.lit("X"), F.lit("zip"), F.lit("01234-000")),
                    F.lit('{"city": "X", "zip": "01234-000"}')):
        raw = base.select("order_id", address.alias("shipping_address"))
        for c in ORDER_DOC.fieldNames():
            if c not in raw.columns:
                raw = raw.withColumn(c, F.lit(None).cast(ORDER_DOC[c].dataType))
        row = stage_orders(raw).first()
        assert (row.shipping_city, row.shipping_state, row.shipping_zip) == ("X", None, "01234-000")


def test_landing_replaces_and_reruns_equal(spark, tmp_path):
    root = str(tmp_path / "landed")
    first = spark.range(10).withColumn("_extracted_at", F.current_timestamp())
    land_full_refresh(first, root, "t")
    land_full_refresh(spark.range(3), root, "t", extracted_at="2025-01-01 00:00:00+00:00")
    again = land_full_refresh(spark.range(3), root, "t", extracted_at="2025-01-01 00:00:00+00:00")
    assert sorted(r.id for r in read_published(spark, root, "t").collect()) == [0, 1, 2]
    assert again.select("_extracted_at").distinct().count() == 1


def test_synthetic_customers(spark):
    df = synthetic_customers(spark, 200, seed=5, as_of="2025-01-01 00:00:00")
    rows = df.collect()
    assert len({r.customer_id for r in rows}) == 200 and len({r._id for r in rows}) == 200
    for r in rows:
        assert r.segment in ("premium", "standard") and "@" in r.email
        assert dt.timedelta(days=1) <= dt.datetime(2025, 1, 1) - r.created_at <= dt.timedelta(days=365)
    assert sorted(rows) == sorted(synthetic_customers(spark, 200, seed=5).collect())


def test_upsert_writes_only_the_touched_buckets(spark, tmp_path):
    from storeflow.sources import tables
    root, order = str(tmp_path), [F.col("v").desc()]
    first = spark.createDataFrame([(f"k{i}", 1) for i in range(100)] + [(None, 1)], "k string, v int")
    tables.upsert_table(first, root, "t", "k", order, n_buckets=16)
    before = set(read_published(spark, root, "t").inputFiles())
    batch = spark.createDataFrame([("k7", 2), ("k7", 3), ("new", 1), ("k8", 0)], "k string, v int")
    for _ in range(2):  # a replay changes nothing
        tables.upsert_table(batch, root, "t", "k", order)
        found = read_published(spark, root, "t")
        want = {f"k{i}": 1 for i in range(100)} | {None: 1, "k7": 3, "new": 1}
        assert {r.k: r.v for r in found.collect()} == want and found.count() == len(want)
    assert len(before & set(found.inputFiles())) >= len(before) - 3
    tables.upsert_table(batch.where("false"), root, "t", "k", order)
    assert read_published(spark, root, "t").count() == len(want)


def test_replacing_rows_by_key_leaves_other_buckets_alone(spark, tmp_path):
    from storeflow.sources import tables
    root, schema = str(tmp_path), "k string, v int"
    first = spark.createDataFrame([(f"k{i}", 1) for i in range(10)] + [(None, 1)], schema)
    tables.replace_rows(first, first, root, "t", "k", n_buckets=64)
    before = set(read_published(spark, root, "t").inputFiles())
    rows = spark.createDataFrame([("k7", 2), ("new", 2), ("new", 2), (None, 2)], schema)
    keys = spark.createDataFrame([("k7",), ("k8",), ("new",), (None,), ("absent",)], "k string")
    for _ in range(2):  # a replay changes nothing
        tables.replace_rows(rows, keys, root, "t", "k")
        found = read_published(spark, root, "t")
        want = [(f"k{i}", 1) for i in range(10) if i not in (7, 8)] + [("k7", 2), ("new", 2), ("new", 2), (None, 2)]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert len(before & set(found.inputFiles())) >= len(before) - 5
    tables.replace_rows(rows.where("false"), read_published(spark, root, "t"), root, "t", "k")
    assert read_published(spark, root, "t").count() == 0
