"""Backlog, forecast, profiles, star schema, pseudonyms and identities."""

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from storeflow.operators.components import linked_groups
from storeflow.plans import identities, planning, privacy, profiles, star
from storeflow.sources import tables
from storeflow.sources.schemas import CUSTOMER_DOC, ORDER_DOC, PRODUCT
from tests.compare import assert_same


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("module, name", [
    (planning, "order_backlog_by_day"), (profiles, "column_profile"), (star, "sales_star_schema")])
def test_matches_sql(spark, sf001, module, name):
    assert_same(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001)


def order(i, order_id, status, amount, created, updated):
    def time(text):
        return text and dt.datetime.fromisoformat(f"2024-03-{text}")
    return (f"{i:024x}", order_id, "c", None, None, status, amount, "BRL", None, None, time(created), time(updated),
            dt.datetime(2024, 4, 1))


def test_backlog(spark):
    docs = spark.createDataFrame([
        order(1, "a", "pending", 10.0, "01 10:00", None), order(2, "a", " Completed", 12.0, "01 10:00", "04 09:00"),
        order(2, "a", " Completed", 12.0, "01 10:00", "04 09:00"),  # an exact repeat
        order(3, "b", "refunded", 5.0, "02 10:00", "01 08:00"),     # closed before it opened
        order(4, "c", "pending", None, "02 11:00", None), order(5, "d", None, 7.5, "02 12:00", None),
        order(6, None, "pending", 1.0, "01 10:00", None), order(7, "e", "pending", 1.0, None, None)], ORDER_DOC)
    got = [(r.day.day, r.opened, r.closed, r.open_orders, float(r.open_amount))
           for r in planning.backlog_by_day(docs).orderBy("day").collect()]
    assert got == [(1, 1, 0, 1, 12.0), (2, 3, 1, 3, 19.5), (3, 0, 0, 3, 19.5), (4, 0, 1, 2, 7.5)]
    assert planning.backlog_by_day(docs.where("false")).count() == 0


def test_forecast_uses_earlier_weeks_only_and_beats_repeating_the_last_week(spark, sf001):
    monday = dt.date(2024, 3, 4)
    weekly = spark.createDataFrame([
        ("a", monday - dt.timedelta(weeks=2), 6), ("a", monday - dt.timedelta(weeks=4), 2), ("a", monday, 1000),
        ("b", monday - dt.timedelta(weeks=1), -3)], "product_id string, week_start date, units long")
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    found = {(r.product_id, r.week_start): r.forecast_units for r in planning.forecast_units(weekly, products, monday).collect()}
    assert found == {(p, monday + dt.timedelta(weeks=i)): units for p, units in [("a", 2.0), ("b", 0.0), ("c", 0.0)] for i in range(4)}

    result = planning.demand_forecast(spark, sf001).collect()
    first = min(r.week_start for r in result)
    orders = planning.readers.newest_order_versions(planning.readers.order_docs(spark, sf001))
    last = {r.product_id: r.units for r in planning.weekly_units(orders).where(
        F.col("week_start") == first - dt.timedelta(weeks=1)).collect()}
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in result)
    assert error <= 0.9 * sum((last.get(r.product_id, 0) - r.actual_units) ** 2 for r in result)


def test_column_profile_of_odd_columns(spark):
    long = "x" * 100
    df = spark.createDataFrame(
        [("", [1, None], 0.0), ("  ", [1, None], -0.0), (long, None, float("nan")), (long, [], None), (long + "y", [1], 2.5), (None, [], 2.5)],
        "t string, a array<int>, d double")
    assert rows(profiles.profile_columns(df)) == [("a", 6, 1, 0, 3, 2), ("d", 6, 1, 0, 3, 2), ("t", 6, 1, 2, 4, 2)]
    assert rows(profiles.profile_columns(df.where("false"))) == [(c, 0, 0, 0, 0, 0) for c in "adt"]


def test_document_fields(spark):
    lines = ['{"a": {"$date": {"$numberLong": "5"}}, "b": [1, 2.5, "x", null, {"c": true}]}', '{"b": [], "\\u0061": {}}',
             '{"a": 1', "[1]", '{"a": NaN}', None, '{"a": 1} {}']
    found = profiles.document_fields(spark.createDataFrame([("k", line) for line in lines], "collection string, doc string"))
    assert rows(found.drop("collection")) == sorted([
        ("$", "object", 2, 2), ("$", "unreadable", 5, 5), ("$.a", "$date", 1, 1), ("$.a", "object", 1, 1), ("$.b", "array", 2, 2),
        ("$.b[]", "number", 2, 1), ("$.b[]", "string", 1, 1), ("$.b[]", "null", 1, 1), ("$.b[]", "object", 1, 1),
        ("$.b[].c", "boolean", 1, 1)], key=repr)


def test_star_dimensions_hold_every_key_once(spark, tmp_path):
    item = [("p1", "n", 2, 1.5), (None, "n", None, 1.0), ("p9", "n", 1, None)]
    orders = spark.createDataFrame([
        (*order(1, "a", "pending", 1.0, "01 10:00", None)[:8], item, *order(1, "a", "", 1.0, "01 10:00", None)[9:]),
        order(2, "b", "pending", 1.0, "03 10:00", None)], ORDER_DOC)
    customers = spark.createDataFrame([("1", None, "nobody", None, None, None, None, None), ("2", "z", "Zoe", None, None, None, None, None)],
                                      CUSTOMER_DOC)
    products = spark.createDataFrame([("p1", "one", None, 1.0, True), ("p2", "two", None, 1.0, True)], PRODUCT)
    star.build_star(orders, customers, products, str(tmp_path))
    read = {name: tables.read_published(spark, str(tmp_path), name) for name in ["customers", "products", "days", "order_items"]}
    assert {(r.customer_id, r.name) for r in read["customers"].collect()} == {("c", None), ("z", "Zoe"), (None, None)}
    assert {r.product_id for r in read["products"].collect()} == {"p1", "p2", "p9", None}
    assert read["products"].count() == 4 and read["days"].count() == 3
    assert [(r.position, r.line_amount) for r in read["order_items"].orderBy("position").collect()] == [(1, 3.0), (2, None), (3, None)]
    with pytest.raises(ValueError):
        star.build_star(orders, customers, products.union(products), str(tmp_path))


def test_pseudonyms(spark):
    # The secret is made up for this test.
    secret = b"made-up secret " * 7
    df = spark.createDataFrame([("é", "é"), ("é ", None), ("é", "x")], "customer_id string, name string")
    copy = privacy.pseudonymise(df, {"customer_id": "id", "name": "name"}, privacy.pseudonyms(spark, secret))
    want = hmac.new(secret, "id:é".encode(), hashlib.sha256).hexdigest()[:32]
    got = copy.collect()
    assert got[0].customer_id == got[2].customer_id == want and got[1].name is None
    assert len({r.customer_id for r in got} | {r.name for r in got}) == 5
    plan = copy._jdf.queryExecution().toString()
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")
    assert all(bytes(b ^ pad for b in key).hex().upper() not in plan.upper() for pad in (0x36, 0x5C))
    other = privacy.pseudonymise(df, {"customer_id": "id"}, privacy.pseudonyms(spark, b"another")).first()
    assert other.customer_id != want and other.name == "é"


def test_linked_groups_equal_a_plain_search(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 400)]
    links += [(rnd.randrange(500, 900), rnd.randrange(500, 900)) for _ in range(200)] + [(7, 7), (3, 2)]
    group = {node: node for link in links if link[0] != link[1] for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = linked_groups(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.group for r in found.collect()} == group
    assert linked_groups(found.where("false").toDF("a", "b")).count() == 0


def test_people_behind_records(spark, sf001):
    records = [("s1", "c1", "Ana", "a@x"), ("s2", "c2", "Ana", " A@X "), ("s3", "c2", "ANA ", None), ("s4", "c2", "Bia", ""),
               ("s5", None, "Bia", " "), ("s6", "c2", " ", None), ("s7", "C2", "ana", None)]
    found = identities.find_people(spark.createDataFrame(records, "record_id string, customer_id string, name string, email string"))
    assert {(r.record_id, r.person_id, r.person_records) for r in found.collect()} == {
        ("s1", "s1", 3), ("s2", "s1", 3), ("s3", "s1", 3), *[(f"s{i}", f"s{i}", 1) for i in (4, 5, 6, 7)]}
    people = identities.customer_identities(spark, sf001)
    assert people.count() == people.select("record_id").distinct().count() > people.select("person_id").distinct().count()
