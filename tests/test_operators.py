"""Operator tests on small hand-built rows, including NULLs and empty inputs."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from storeflow.functions.business import ticket_band, value_segment
from storeflow.functions.geo import haversine_distance
from storeflow.functions.safe import (
    SURROGATE_NULL_TOKEN,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    width_bucket,
)
from storeflow.functions.urls import url_host, url_parameter, url_path
from storeflow.operators import quality as q
from storeflow.operators.ordering import with_row_index


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bands_and_segments(spark):
    amounts = [99.99, 100.0, 499.99, 500.0, 1999.99, 2000.0, 99.995, -5.0, None]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = [r[0] for r in df.select(ticket_band(F.col("a").cast("decimal(12,2)"))).collect()]
    assert got == ["baixo", "medio", "medio", "alto", "alto", "premium", "medio", "baixo",
                   "premium"]
    rev = spark.createDataFrame([(v,) for v in [299.99, 300.0, 1000.0, 3000.0, None]], "r double")
    assert [r[0] for r in rev.select(value_segment("r")).collect()] == [
        "new", "potential", "loyal", "champion", "new"]


def test_urls(spark):
    # made-up URLs covering the text rules
    urls = ["https://shop.example:8080/a/b?x=1#frag", "android-app://com.shop/path",
            "shop.example?uid=7&id=3", "http://Shop.Example/", "shop.example",
            "https://shop.example/p?utm_source=&utm_source=x"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(url_host("u"), url_path("u"), url_parameter("u", "id"),
                    url_parameter("u", "utm_source")).collect()
    assert [tuple(r) for r in got] == [
        ("shop.example:8080", "a/b", None, None),
        ("com.shop", "/com.shop/path", None, None),
        ("shop.example", "", "7", None),
        ("Shop.Example", "", None, None),
        ("shop.example", "shop.example", None, None),
        ("shop.example", "p", None, None)]


def test_safe_arithmetic_keys_and_buckets(spark):
    df = spark.createDataFrame([(None, None, 2), (1, 2, 3)], "a int, b int, c int")
    got = df.select(safe_add("a", "b", "c"), safe_subtract("a", "b", "c"),
                    safe_divide("c", "a")).collect()
    assert [tuple(r) for r in got] == [(2, -2, None), (6, -4, 3.0)]
    keys = spark.createDataFrame([("ORD-7", 2), ("ORD-7", None)], "order_id string, line int")
    k = [r[0] for r in keys.select(surrogate_key("order_id", "line")).collect()]
    assert k[0] == hashlib.md5(b"ORD-7-2").hexdigest()
    assert k[1] == hashlib.md5(f"ORD-7-{SURROGATE_NULL_TOKEN}".encode()).hexdigest()
    totals = spark.createDataFrame([(v,) for v in (-0.01, 0.0, 74.99, 75.0, 299.99, 300.0)], "total double")
    assert [r[0] for r in totals.select(width_bucket("total", 0, 300, 4)).collect()] == [0, 1, 1, 2, 4, 5]


def test_haversine(spark):
    # A quarter of a great circle, from the equator to the pole, and no way at all.
    df = spark.createDataFrame([(0.0, -46.6, 90.0, 10.0), (-23.5, -46.6, -23.5, -46.6)],
                               "a double, b double, c double, d double")
    far, none = df.select(haversine_distance("a", "b", "c", "d", "km").alias("km"),
                          haversine_distance("a", "b", "c", "d", "mi").alias("mi")).collect()
    assert 10_000 < far.km < 10_020 and abs(far.km / far.mi - 1.609) < 0.01
    assert (none.km, none.mi) == (0.0, 0.0)
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "ft")


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    out = with_row_index(df, ["k"], "i").collect()
    assert sorted((r.i, r.k) for r in out) == [(i, i) for i in range(1000)]


# --------------------------------------------------------------- checks: 4 cases

def test_row_level_checks(spark):
    df = spark.createDataFrame([(1, 5, " "), (2, None, ""), (None, -1, None), (4, 11, "ok")],
                               "id int, v int, s string")
    empty = df.filter(F.lit(False))
    assert q.not_null(df, "id").count() == 1 and q.not_null(empty, "id").count() == 0
    assert rows(q.accepted_range(df, "v", 0, 10).select("v")) == [(-1,), (11,)]
    assert q.accepted_range(df, "v", -1, 11).count() == 0
    assert q.accepted_range(df, "v", -1, 11, inclusive=False).count() == 2
    assert q.expression_is_true(df, ">= 0", column="v").count() == 1
    assert q.not_empty_string(df, "s").count() == 2
    assert q.not_empty_string(df, "s", trim_whitespace=False).count() == 1


def test_value_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("B",)], "c string")
    assert rows(q.unique(df, "c")) == [("a", 2)]
    assert rows(q.accepted_values(df, "c", ["a", "b"])) == [("B", 1)]
    assert rows(q.not_accepted_values(df, "c", ["a", "z"])) == [("a", 2)]
    assert rows(q.unique_combination_of_columns(df, ["c"])) == [("a", 2), (None, 2)]


def test_grouped_checks(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", 1), ("y", 1), ("z", 1),
                                ("z", 2), (None, None)], "g string, v int")
    assert rows(q.at_least_one(df, "v", ["g"])) == [("x", 0), (None, 0)]
    assert q.at_least_one(df.filter(F.lit(False)), "v").count() == 1
    assert rows(q.not_constant(df, "v", ["g"])) == [("y", 1)]
    share = rows(q.not_null_proportion(df, "v", 0.9, group_by=["g"]))
    assert share == [("x", 0.0, 2), (None, 0.0, 1)]
    assert q.not_null_proportion(df.filter(F.lit(False)), "v", 0.5).count() == 0


def test_recency_and_row_counts(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 1)), ("b", dt.datetime(2024, 1, 2)),
                                ("c", None)], "g string, t timestamp_ntz")
    as_of = F.lit("2024-01-03 00:00:00").cast("timestamp_ntz")
    assert [r.g for r in q.recency(df, "t", "day", 1, as_of, ["g"]).collect()] == ["a"]
    a = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    er = {r.k: (r.rows_a, r.rows_b, r.failures) for r in q.equal_rowcount(a, b, ["k"]).collect()}
    assert er == {1: (2, 1, 1), 2: (0, 1, 1)}
    assert q.equal_rowcount(a, b).count() == 0
    assert q.fewer_rows_than(a, b).first().failures == 1
    assert q.fewer_rows_than(a.limit(2), b).count() == 0


def test_two_table_checks(spark):
    child = spark.createDataFrame([(1,), (4,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert q.relationships_where(child, "id", parent, "id").count() == 2
    assert q.relationships_where(child, "id", parent, "id", from_condition="id < 4").count() == 0
    a = spark.createDataFrame([("x", 1.0000001), ("y", 2.0)], "id string, f double")
    b = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "id string, f double")
    assert q.equality(a, b, precision=4).count() == 0
    assert rows(q.equality(a, b, precision=8).select("which_diff")) == [("a_minus_b",),
                                                                         ("b_minus_a",)]
    assert q.cardinality_equality(parent, "id", parent, "id").count() == 0


def test_ordered_checks(spark):
    df = spark.createDataFrame([("s", 1), ("s", 2), ("s", 4), ("s", 4), ("t", 10), ("t", None)],
                               "g string, n int")
    bad = rows(q.sequential_values(df, "n", group_by=["g"]).select("n", "previous_n"))
    assert bad == [(4, 2), (4, 4)]
    ranges = spark.createDataFrame(
        [(1, 1, 3), (1, 3, 5), (1, 4, 6), (2, 1, 1), (2, 1, 2), (3, None, 2)],
        "p int, lo int, hi int")
    out = rows(q.mutually_exclusive_ranges(ranges, "lo", "hi", ["p"]).select(
        "p", "lo", "hi", "lower_ok", "next_ok"))
    assert out == [(1, 3, 5, True, False), (2, 1, 1, False, True), (3, None, 2, False, True)]
    z = rows(q.mutually_exclusive_ranges(ranges, "lo", "hi", ["p"],
                                         zero_length_range_allowed=True).select("p", "lo", "hi"))
    assert z == [(1, 3, 5), (3, None, 2)]


def test_columns_match_and_report(spark):
    df = spark.createDataFrame([(1, "a")], "ID int, extra string")
    assert rows(q.columns_match(df, ["id", "name"])) == [("extra", "unexpected"),
                                                          ("name", "missing")]
    data = spark.createDataFrame([(1, "x"), (1, None)], "id int, s string")
    report = q.quality_report([q.not_null_spec("t", data, "s"), q.unique_spec("t", data, "id"),
                               q.accepted_values_spec("t", data, "s", ["x"])])
    assert [tuple(r) for r in report.collect()] == [
        ("t", "not_null", "s", 1, "error"), ("t", "unique", "id", 1, "error"),
        ("t", "accepted_values", "s", 0, "pass")]
    warn = q.CheckSpec("t", "not_null", "s", base=data, row_failures=F.count_if(F.col("s").isNull()),
                       severity="warn")
    assert q.quality_report([warn]).first().status == "warn"


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_neighbours_match_windows_with_a_hot_group(spark, partitions):
    from pyspark.sql import Window

    from storeflow.operators.ordering import with_neighbours
    data = [(i, "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{i % 7}"),
             None if i % 13 == 0 else (i * 37) % 50) for i in range(600)]
    df = spark.createDataFrame(data, "id int, g string, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = with_neighbours(df, ["g"], order, previous={"pv": "v"}, following={"nid": "id"},
                          has_next="hn", partitions=partitions)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("*", F.lag("v").over(w).alias("pv"), F.lead("id").over(w).alias("nid"),
                     F.lead(F.lit(1)).over(w).isNotNull().alias("hn"))
    assert rows(got) == rows(want)


def test_ungrouped_ordered_checks(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 5, 5, 6, None]], "n int")
    assert rows(q.sequential_values(df, "n").select("n", "previous_n")) == [(5, 3), (5, 5)]
    r = spark.createDataFrame([(1, 3), (3, 4), (3, 5), (7, 7)], "lo int, hi int")
    assert rows(q.mutually_exclusive_ranges(r, "lo", "hi").select("lo", "hi")) == [
        (3, 4), (7, 7)]


def test_frame_level_rules(spark, tmp_path):
    from storeflow.operators import enrich
    from storeflow.sources.catalog import publish_catalog_table
    df = spark.createDataFrame(
        [("completed", 1500.0, "premium", "2024-08-03 07:05:00", "2024-08-03 10:35:00"),
         (None, None, None, "2024-08-05 18:40:00", None)],
        "order_status string, total_amount double, customer_segment string, "
        "order_created_at string, order_updated_at string")
    out = (df.transform(lambda d: enrich.cast_money_columns(d, ["total_amount"]))
           .transform(lambda d: enrich.cast_timestamps(d, ["order_created_at", "order_updated_at"]))
           .transform(enrich.with_ticket_band).transform(enrich.with_order_flags)
           .transform(enrich.with_processing_hours))
    first, second = out.orderBy(F.col("order_status").asc_nulls_last()).collect()
    assert (first.ticket_categoria, first.is_vip_order) == ("alto", True)
    assert first.processing_hours == 3.5
    assert (second.ticket_categoria, second.is_completed, second.is_vip_order,
            second.processing_hours) == ("premium", None, None, None)
    with pytest.raises(TypeError):
        enrich.with_safe_difference(df, "d", "total_amount")
    table = publish_catalog_table(out, "storeflow_test_db", "orders", str(tmp_path / "db"))
    assert table.count() == 2
    again = publish_catalog_table(out.limit(1), "storeflow_test_db", "orders", str(tmp_path / "db"))
    assert again.count() == 1


@pytest.mark.parametrize("cell_degrees", [2.0, 45.0])
def test_grid_nearest_equals_exhaustive_nearest(spark, cell_degrees):
    import random

    from storeflow.operators.nearest import nearest_site, nearest_site_grid
    rnd = random.Random(11)
    # made-up coordinates, including the date line, the poles and a NULL
    points = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(150)]
    points += [(150, None, 1.0), (151, 89.9, 179.99), (152, -89.9, -179.99)]
    sites = [(j, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for j in range(40)]
    sites += [(99, 10.0, 179.9), (98, None, 0.0)]
    df = spark.createDataFrame(points, "id int, la double, lo double")
    st = spark.createDataFrame(sites, "sid long, sla double, slo double")
    exhaustive = rows(nearest_site(df, "la", "lo", st, "sid", "sla", "slo"))
    grid = rows(nearest_site_grid(df, "la", "lo", st, "sid", "sla", "slo",
                                  cell_degrees=cell_degrees))
    assert [r[:4] for r in grid] == [r[:4] for r in exhaustive]
    for g, e in zip(grid, exhaustive):
        assert (g[4] is None and e[4] is None) or abs(g[4] - e[4]) < 1e-6


def test_sequential_values_with_time_steps_and_even_steps(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in (0, 1, 2, 4)]
    df = spark.createDataFrame([(1, t) for t in hours], "g int, t timestamp_ntz")
    bad = rows(q.sequential_values(df, "t", interval=1, datepart="hour").select("t"))
    assert bad == [(dt.datetime(2024, 1, 1, 4),)]
    pages = spark.createDataFrame([("s1", 10), ("s1", 15), ("s1", 25), ("s2", 5)], "session string, hit int")
    for spread in (False, True):
        late = q.sequential_values(pages, "hit", interval=5, group_by=["session"], spread_groups=spread)
        assert rows(late.select("session", "hit")) == [("s1", 25)]


def test_recency_on_dates_and_proportion_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 0),)], "t timestamp_ntz")
    late = F.lit("2024-01-02 22:00:00").cast("timestamp_ntz")
    assert q.recency(df, "t", "day", 1, late).count() == 0
    assert q.recency(df, "t", "day", 1, F.lit("2024-01-03 00:00:00").cast("timestamp_ntz"),
                     ignore_time_component=True).count() == 1
    half = spark.createDataFrame([(1,), (None,)], "v int")
    assert q.not_null_proportion(half, "v", 0.5, 0.5).count() == 0
    assert q.not_null_proportion(half, "v", 0.6).count() == 1
    assert q.not_null_proportion(half, "v", 0.1, 0.4).count() == 1


def test_equality_options(spark):
    a = spark.createDataFrame([(1, "x", 9), (1, "x", 9)], "id int, s string, extra int")
    b = spark.createDataFrame([(1, "x", 8)], "id int, s string, extra int")
    assert q.equality(a, b, compare_columns=["id", "s"]).count() == 0
    assert q.equality(a, b, exclude_columns=["EXTRA"]).count() == 0
    assert q.equality(a, b).count() == 2
    with pytest.raises(ValueError):
        q.equality(a, b, compare_columns=["id"], exclude_columns=["s"])
    with pytest.raises(ValueError):
        q.equality(a, b.drop("extra"))


def test_cardinality_counts_null_values(spark):
    a = spark.createDataFrame([(None,), (None,), ("k",)], "c string")
    b = spark.createDataFrame([(None,), ("k",)], "c string")
    assert rows(q.cardinality_equality(a, "c", b, "c")) == [("a_minus_b", None, 2),
                                                           ("b_minus_a", None, 1)]


def test_recency_defaults_to_now(spark):
    recent = spark.createDataFrame([(dt.datetime(2000, 1, 1),)], "t timestamp_ntz")
    assert q.recency(recent, "t", "day", 1).count() == 1
    fresh = recent.select(F.localtimestamp().alias("t"))
    assert q.recency(fresh, "t", "day", 1).count() == 0
