"""The daily refresh: land, stage, check, curate, check, report.

One Spark batch job replaces the scheduler's extract and transform jobs and
runs its steps in a fixed order:

1. land ``order_docs`` and ``customer_docs`` by full overwrite;
2. publish the staging views and run the eight staging assertions;
3. only if none of them errors, rebuild ``curated_orders`` and
   ``curated_customers_summary``;
4. run the eight curated assertions and return the sixteen-row report.

Every table is published with the commit protocol of
:mod:`storeflow.sources.tables`, so readers never see a half-written table
and the previous curated tables stay readable until the new ones commit.
Each finished step leaves a marker under ``<warehouse>/_runs/<run id>/``,
where the run id is derived from the run time; running the same run again
(after a crash, or twice) skips finished steps and returns the same report.
It goes on with the tables that it has landed itself, even if another run has
landed newer ones since. Readers of the curated tables see those of the run that
was completed last, whatever its run time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans.core import CURATED_CHECKS_SQL, STAGING_CHECKS_SQL
from storeflow.plans.marts import curated_orders, customer_summary
from storeflow.plans.params import DEFAULT_RUN_TS
from storeflow.plans.readers import HOT_CUSTOMER_SHARE
from storeflow.plans.staging import stage_customers, stage_orders
from storeflow.plans.suites import curated_report, staging_report
from storeflow.sources.collections import read_collection, read_table, table_path
from storeflow.sources.exports import parse_documents
from storeflow.sources.schemas import CUSTOMER_DOC, ORDER_DOC
from storeflow.sources import tables
from storeflow.workspace import run_folder

STEPS = ["land_orders", "land_customers", "staging_checks", "curated_orders",
         "customer_summary", "curated_checks"]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a given step."""


def run_id_for(run_ts) -> str:
    return "run-" + re.sub(r"[^0-9A-Za-z]+", "", str(run_ts))


class _Run:
    def __init__(self, spark: SparkSession, warehouse: str, run_ts, stop_after: str | None):
        self.spark = spark
        self.warehouse = warehouse
        self.run_id = run_id_for(run_ts)
        self.state = f"{warehouse}/_runs/{self.run_id}"
        self.stop_after = stop_after

    def done(self, step: str) -> bool:
        return tables.exists(self.spark, self.state, f"step_{step}")

    def finish(self, step: str, report: DataFrame | None = None) -> None:
        marker = report if report is not None else self.spark.range(0)
        tables.publish_table(marker, self.state, f"step_{step}", version_prefix=self.run_id)
        if self.stop_after == step:
            raise RefreshStopped(f"stopped after {step}")

    def step_output(self, step: str) -> DataFrame:
        return tables.read_published(self.spark, self.state, f"step_{step}")

    def read(self, root: str, name: str) -> DataFrame:
        """This run's version of ``name``, or the newest one if it has written none."""
        return tables.read_published(self.spark, root, name, tables.find_version(self.spark, root, name, self.run_id))

    def publish(self, df: DataFrame, root: str, name: str) -> None:
        """Commit ``df`` as this run's version of ``name`` unless already committed."""
        if tables.has_version(self.spark, root, name, self.run_id):
            return
        tables.publish_table(df, root, name, version_prefix=self.run_id)


def _check_step(stop_after: str | None, run_ts=DEFAULT_RUN_TS) -> None:
    if run_ts is None:
        raise ValueError("a refresh needs an explicit run_ts, so that a rerun can resume it")
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}")


def extract(spark: SparkSession, sources: dict[str, str | DataFrame], warehouse: str,
            run_ts=DEFAULT_RUN_TS, stop_after: str | None = None,
            source_format: str = "parquet") -> None:
    """Land both collections by full overwrite (the extraction half of a refresh).

    ``sources`` maps ``order_docs`` and ``customer_docs`` to their exports: a
    path, or the lines of a document store's dump as a DataFrame with the
    column ``doc``. Files of the format ``json`` are read as such lines, too.
    Unreadable lines are published under ``<warehouse>/rejected``.
    """
    _check_step(stop_after, run_ts)
    run = _Run(spark, warehouse, run_ts, stop_after)
    for step, name, schema in (("land_orders", "order_docs", ORDER_DOC),
                               ("land_customers", "customer_docs", CUSTOMER_DOC)):
        if not run.done(step):
            source = sources[name]
            if isinstance(source, str) and source_format == "json":
                source = spark.read.text(source).select(F.col("value").alias("doc"))
            if isinstance(source, DataFrame):
                docs, rejected = parse_documents(source, schema, run_ts)
                run.publish(rejected, f"{warehouse}/rejected", name)
            else:
                docs = read_collection(spark, source, schema, format=source_format)
            run.publish(docs, f"{warehouse}/landed", name)
            run.finish(step)


def transform(spark: SparkSession, warehouse: str, run_ts=DEFAULT_RUN_TS,
              stop_after: str | None = None) -> DataFrame:
    """Stage, check, curate and check the landed tables (the transformation half).

    Staging views are published, the staging assertions run first, and the
    curated tables are rebuilt only when none of them errors. Returns the
    sixteen-row report.
    """
    _check_step(stop_after, run_ts)
    run = _Run(spark, warehouse, run_ts, stop_after)
    landed, curated = f"{warehouse}/landed", f"{warehouse}/curated"
    stg_o = stage_orders(run.read(landed, "order_docs"), run_ts)
    stg_c = stage_customers(run.read(landed, "customer_docs"), run_ts)
    tables.publish_view(stg_o, "stg_orders")
    tables.publish_view(stg_c, "stg_customers")

    if not run.done("staging_checks"):
        run.finish("staging_checks", staging_report(stg_o, stg_c))
    staged = run.step_output("staging_checks")
    staging_ok = staged.filter(F.col("status") == "error").limit(1).count() == 0

    if staging_ok:
        if not run.done("curated_orders"):
            run.publish(curated_orders(stg_o, stg_c, run_ts, hot_key_share=HOT_CUSTOMER_SHARE),
                        curated, "curated_orders")
            run.finish("curated_orders")
        if not run.done("customer_summary"):
            run.publish(customer_summary(stg_o, stg_c, run_ts), curated,
                        "curated_customers_summary")
            run.finish("customer_summary")
        if not run.done("curated_checks"):
            report = curated_report(run.read(curated, "curated_orders"), run.read(curated, "curated_customers_summary"))
            run.finish("curated_checks", report)
        checked = run.step_output("curated_checks")
    else:
        checked = spark.createDataFrame(
            _CURATED_ROWS, "model string, check string, column_name string").select(
            "model", "check", "column_name", F.lit(None).cast("bigint").alias("failures"),
            F.lit("skipped").alias("status"))
    return _ordered(staged, checked)


def refresh(spark: SparkSession, sources: dict[str, str | DataFrame], warehouse: str,
            run_ts=DEFAULT_RUN_TS, stop_after: str | None = None,
            source_format: str = "parquet") -> DataFrame:
    """Run (or resume) the whole refresh for ``run_ts`` and return its report.

    ``stop_after`` names a step after which the run stops with
    :class:`RefreshStopped`, as an operator would to pause a refresh; the
    next call with the same ``run_ts`` resumes after that step.
    """
    extract(spark, sources, warehouse, run_ts, stop_after, source_format)
    return transform(spark, warehouse, run_ts, stop_after)


_CURATED_ROWS = [
    ("curated_orders", "not_null", "order_id"),
    ("curated_orders", "not_null", "is_completed"),
    ("curated_orders", "unique", "order_id"),
    ("curated_orders", "accepted_values", "ticket_categoria"),
    ("curated_customers_summary", "not_null", "customer_id"),
    ("curated_customers_summary", "not_null", "lifetime_value"),
    ("curated_customers_summary", "unique", "customer_id"),
    ("curated_customers_summary", "accepted_values", "rfm_segment"),
]


def _ordered(staged: DataFrame, checked: DataFrame) -> DataFrame:
    a = staged.select(F.lit(0).alias("__part"), F.monotonically_increasing_id().alias("__pos"), "*")
    b = checked.select(F.lit(1).alias("__part"), F.monotonically_increasing_id().alias("__pos"), "*")
    return a.unionByName(b).orderBy("__part", "__pos").drop("__part", "__pos")


def _sources(data_dir: str) -> dict[str, str]:
    return {"order_docs": table_path(data_dir, "order_docs"),
            "customer_docs": table_path(data_dir, "customer_docs")}


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh over the folder's collections into a new warehouse."""
    return refresh(spark, _sources(data_dir), run_folder(spark, "warehouse"))


def refresh_restart(spark: SparkSession, data_dir: str, stop_after: str = "staging_checks"
                    ) -> DataFrame:
    """Stop a refresh after ``stop_after``, then rerun it to completion.

    The resumed run skips the finished steps and returns the same report as
    an uninterrupted run.
    """
    warehouse = run_folder(spark, "warehouse")
    try:
        refresh(spark, _sources(data_dir), warehouse, stop_after=stop_after)
    except RefreshStopped:
        pass
    return refresh(spark, _sources(data_dir), warehouse)


def _dump(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    lines = read_table(spark, data_dir, "document_dump")
    return {"order_docs": lines.where("collection = 'orders'"),
            "customer_docs": lines.where("collection = 'customers'")}


def land_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the orders of a document store's dump, with unreadable lines set
    aside in a table of their own, and return the landed table."""
    warehouse = run_folder(spark, "warehouse")
    docs, rejected = parse_documents(_dump(spark, data_dir)["order_docs"], ORDER_DOC, DEFAULT_RUN_TS)
    tables.publish_table(rejected, f"{warehouse}/rejected", "order_docs")
    tables.publish_table(docs, f"{warehouse}/landed", "order_docs")
    return tables.read_published(spark, f"{warehouse}/landed", "order_docs")


def refresh_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh from a document store's dump and return the curated
    orders as a reader finds them; without a successful run there are none."""
    warehouse = run_folder(spark, "warehouse")
    refresh(spark, _dump(spark, data_dir), warehouse)
    if tables.exists(spark, f"{warehouse}/curated", "curated_orders"):
        return tables.read_published(spark, f"{warehouse}/curated", "curated_orders")
    orders, customers = (spark.createDataFrame([], schema) for schema in (ORDER_DOC, CUSTOMER_DOC))
    return curated_orders(stage_orders(orders), stage_customers(customers))


REFRESH_ALL_SQL = (
    "WITH s AS (" + STAGING_CHECKS_SQL + "), k AS (" + CURATED_CHECKS_SQL + "), "
    "ok AS (SELECT COUNT(*) FILTER (WHERE status = 'error') = 0 AS passed FROM s) "
    """
SELECT model, "check", column_name, failures, status FROM s
UNION ALL
SELECT model, "check", column_name,
       CASE WHEN (SELECT passed FROM ok) THEN failures END AS failures,
       CASE WHEN (SELECT passed FROM ok) THEN status ELSE 'skipped' END AS status
FROM k
""")

REFRESH_RESTART_SQL = REFRESH_ALL_SQL
