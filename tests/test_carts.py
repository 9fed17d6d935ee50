"""Abandoned carts. All page views in the hand-written cases are made up for the tests."""

import datetime as dt
import os

import pytest

from storeflow.sources.schemas import WEB_HIT
from storeflow.streaming import carts
from tests.compare import assert_same, data_root

CART, OTHER = "https://loja.example/carrinho", "https://loja.example/produto/7"


def _hit(hit_id, minute, url=CART, order_id=None, session="s1", second=0):
    at = dt.datetime(2024, 5, 6, 10) + dt.timedelta(minutes=minute, seconds=second)
    return (hit_id, session, None, hit_id, at, url, None, order_id)


def _carts(spark, root):
    return sorted(row.hit_id for row in carts.read_abandoned_carts(spark, root).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(carts.streaming_abandoned_carts(spark, path), carts.STREAMING_ABANDONED_CARTS_SQL, path)


@pytest.mark.parametrize("hits, expected", [
    ([_hit(1, 0)], [1]),
    ([_hit(1, 30), _hit(2, 90)], [2]),  # exactly at the end of the waiting time
    ([_hit(1, 30), _hit(2, 90, second=1)], [1, 2]),
    ([_hit(1, 30), _hit(2, 50, OTHER, "o1")], []),
    ([_hit(1, 30), _hit(2, 50, OTHER)], [1]),
    ([_hit(1, 30, order_id="o1")], [1]),  # its own order id does not count
    ([_hit(1, 30), _hit(2, 30)], [2]),  # same time: the greater id is later
    ([_hit(1, 30), _hit(1, 30)], [1]),  # a copy is no second view
    ([_hit(1, 30), _hit(2, 40, session="s2")], [1, 2]),
    ([_hit(1, 0, CART + "/?a=1"), _hit(2, 0, CART + "s", session="s2"),
      _hit(3, 0, OTHER + "?u=/carrinho", session="s3"), _hit(4, 0, "app/carrinho#x", session="s4")], [1, 4]),
])
def test_rule(spark, hits, expected):
    found = carts.session_stretches(spark.createDataFrame(hits, WEB_HIT)).where("abandoned")
    assert sorted(row.last.hit_id for row in found.collect()) == expected


def test_late_hit_withdraws_a_reported_cart_after_a_restart(spark, tmp_path):
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "out")
    expected = [([_hit(1, 30), _hit(2, 200)], [1, 2]), ([_hit(3, 70, OTHER, "o1"), _hit(2, 200)], [2]), ([_hit(4, 500)], [2, 4])]
    for hits, reported in expected:
        spark.createDataFrame(hits, WEB_HIT).coalesce(1).write.mode("append").parquet(inbox)
        carts.abandoned_carts_stream(carts.hit_stream(spark, inbox, 1), root, f"{root}/_checkpoint")
        assert _carts(spark, root) == reported
