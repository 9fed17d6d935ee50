"""Synthetic documents for load tests and demos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.plans import readers
from storeflow.plans.params import DEFAULT_AS_OF
from storeflow.sources.generate import synthetic_customers as generate_customers
from storeflow.sources.generate import synthetic_orders as generate_orders


def synthetic_orders(spark: SparkSession, data_dir: str, n: int | None = None,
                     seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeded synthetic orders for the folder's customers.

    By default as many orders are generated as there are landed order rows,
    so the synthetic set grows with the real one.
    """
    if n is None:
        n = readers.order_docs(spark, data_dir).count()
    return generate_orders(spark, readers.customer_docs(spark, data_dir), n, seed, as_of)


def synthetic_customers(spark: SparkSession, data_dir: str, duplicate_rate: float = 0.01,
                        seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """As many seeded synthetic customers as there are landed customer rows, a
    share of them with another one's id, to try the uniqueness checks on."""
    n = max(readers.customer_docs(spark, data_dir).count(), 1)
    return generate_customers(spark, n, seed, as_of, duplicate_rate).drop("_id")
