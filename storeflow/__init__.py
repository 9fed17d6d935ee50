"""storeflow: order and customer analytics on Spark.

The package turns landed order and customer documents into typed staging
views, curated order and customer tables, and data quality reports. Every
operator is a DataFrame transformation that Spark plans and runs; nothing is
collected to the driver except small check reports.

Subpackages:

* ``sources``   -- schemas, readers, landing and publishing of tables, JDBC,
  CSV seeds, catalog shard unions and generated data.
* ``functions`` -- column expressions (money, bands, URLs, distances, keys).
* ``operators`` -- reusable table operators (deduplication, pivots, unions,
  data quality checks, nearest-neighbour lookup).
* ``plans``     -- the business jobs: staging, curated tables, reports,
  incremental merges and the end-to-end refresh.
* ``streaming`` -- Structured Streaming versions of landing and metrics.
"""

__all__ = ["session", "workspace"]
