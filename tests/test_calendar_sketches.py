import datetime as dt

import duckdb
import pytest

from storeflow.plans import calendar, sketches
from storeflow.sources.generate import date_spine, generate_series
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("name", ["order_calendar", "daily_order_revenue"])
def test_calendar_matches_sql(spark, sf001, name):
    assert_same(getattr(calendar, name)(spark, sf001), getattr(calendar, name.upper() + "_SQL"),
                sf001)


def test_generate_series(spark):
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_date_spine_days_and_months(spark):
    days = date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()
    assert len(days) == 9 and days[0][0] == dt.datetime(2018, 1, 1)
    months = date_spine(spark, "month", "2024-01-31", "2024-03-01").collect()
    assert [r[0] for r in months] == [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)]


def test_approx_customers_within_five_percent(spark, sf001):
    got = {r.order_month: r.customers for r in
           sketches.approx_customers_by_month(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duck_rows(sketches.APPROX_CUSTOMERS_BY_MONTH_EXACT_SQL, sf001)}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT status, total_amount FROM '{sf001}/order_docs.parquet' "
                       "WHERE total_amount IS NOT NULL").fetchall()
    groups = {}
    for s, a in rows:
        groups.setdefault(s, []).append(a)
    got = {r.status: r for r in sketches.approx_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for s, vals in groups.items():
        vals.sort()
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            lo = vals[max(0, int((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, int((q + 0.01) * len(vals)))]
            assert lo <= v <= hi


def test_top_products_exact(spark, sf001):
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH d AS (SELECT DISTINCT ON (_id) items FROM '{sf001}/order_docs.parquet'),
        e AS (SELECT unnest(items) AS it FROM d)
        SELECT it.product_id, SUM(it.qty) FROM e WHERE it.product_id IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20""").fetchall()
    got = [(r.product_id, r.qty) for r in sketches.approx_top_products(spark, sf001).collect()]
    assert got == [(p, int(q)) for p, q in exact]
