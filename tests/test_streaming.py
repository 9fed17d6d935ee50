import glob
import os
import shutil

import pytest

from storeflow.streaming import orders as st
from tests.compare import assert_same, duck_rows, spark_rows

CASES = ["streaming_order_landing", "streaming_latest_orders", "streaming_daily_orders",
         "streaming_customer_metrics"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(st, name)(spark, sf001), getattr(st, name.upper() + "_SQL"), sf001)


@pytest.fixture()
def split_orders(spark, sf001, tmp_path):
    """The order collection split into eight files by landing time, newest first."""
    src = str(tmp_path / "split")
    (spark.read.parquet(f"{sf001}/order_docs.parquet")
     .orderBy("_extracted_at", ascending=False).repartitionByRange(8, "_extracted_at")
     .write.parquet(src))
    return sorted(glob.glob(f"{src}/part-*.parquet"), reverse=True)


def _feed(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(folder, f"{i:03d}-" + os.path.basename(f))
        if not os.path.exists(dst):
            shutil.copy(f, dst)


@pytest.mark.parametrize("job", ["landing", "latest", "metrics", "daily"])
def test_restart_resumes_without_loss_or_doubling(spark, sf001, split_orders, tmp_path, job):
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "out")
    ck = f"{root}/_checkpoint"
    for upto in (3, 8):
        _feed(split_orders, inbox, upto)
        stream = st.order_stream(spark, inbox, max_files_per_trigger=2)
        if job == "landing":
            st.land_stream(stream, f"{root}/order_docs", ck)
        elif job == "latest":
            st.latest_orders_stream(stream, root, ck)
        elif job == "metrics":
            st.customer_metrics_stream(stream, root, ck)
        else:
            st.daily_keys_stream(stream, root, ck)
    from storeflow.sources import tables
    if job == "landing":
        got = spark.read.parquet(f"{root}/order_docs")
        sql = st.STREAMING_ORDER_LANDING_SQL
    elif job == "latest":
        got = tables.read_published(spark, root, "current_orders")
        sql = st.STREAMING_LATEST_ORDERS_SQL
    elif job == "metrics":
        got = tables.read_published(spark, root, "customer_metrics")
        sql = st.STREAMING_CUSTOMER_METRICS_SQL
    else:
        got = st.daily_counts(spark.read.parquet(f"{root}/daily_keys").drop("batch"))
        sql = st.STREAMING_DAILY_ORDERS_SQL
    assert spark_rows(got) == duck_rows(sql, sf001)
