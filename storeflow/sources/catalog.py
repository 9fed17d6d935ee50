"""Catalog helpers: register landed folders as tables and union table shards."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators.reshape import union_relations
from storeflow.sources.tables import publish_table


def register_tables(spark: SparkSession, database: str, tables: dict[str, str],
                    location: str | None = None, format: str = "parquet") -> None:
    """Register each ``name -> path`` as an external table of ``database``.

    No data is copied: the tables point at the given folders or files. A
    table already registered under the name is re-pointed in one step, so readers
    always find it, unless its columns have changed: then it is registered anew
    (dropping an external table removes only its catalog entry, never its files).
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    for name, path in tables.items():
        existing = [t for t in spark.catalog.listTables(database) if t.name == name.lower()]
        if existing and existing[0].tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} is a managed table; not replacing it")
        if existing and spark.table(f"`{database}`.`{name}`").schema == spark.read.format(format).load(path).schema:
            spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"`{database}`.`{name}`")
            continue
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING {format} LOCATION '{path}'")


def _like(pattern: str, value: str) -> bool:
    """SQL LIKE, ignoring case: only ``%`` and ``_`` are special."""
    expression = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern)
    return re.fullmatch(expression, value, re.IGNORECASE | re.DOTALL) is not None


def matching_tables(spark: SparkSession, schema_pattern: str, table_pattern: str,
                    exclude: str = "") -> list[str]:
    """Qualified names of tables whose namespace and name match LIKE patterns,
    ignoring case; ``exclude`` removes names matching its own pattern."""
    found = []
    for db in spark.catalog.listDatabases():
        if not _like(schema_pattern, db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not _like(table_pattern, t.name):
                continue
            if exclude and _like(exclude, t.name):
                continue
            found.append(f"{db.name}.{t.name}")
    return sorted(found)


def union_matching(spark: SparkSession, schema_pattern: str, table_pattern: str,
                   exclude: str = "", **union_options) -> DataFrame:
    """Union, by column name, every table matching the patterns.

    Each row is tagged with its qualified table name in ``_source_relation``.
    A prefix search is ``table_pattern='prefix%'``.
    """
    names = matching_tables(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations([(n, spark.table(n)) for n in names], **union_options)


def publish_catalog_table(df: DataFrame, database: str, name: str, root: str) -> DataFrame:
    """Rebuild ``database.name`` from ``df`` and return it.

    The rows are published as a new version under ``root`` (see
    :func:`storeflow.sources.tables.publish_table`) and the catalog table is
    re-pointed at that version, so earlier files are never overwritten and
    readers switch to the new rows at once.
    """
    spark = df.sparkSession
    version = publish_table(df, root, name)
    register_tables(spark, database, {name: f"{root}/{name}/v-{version}"},
                    location=f"{root}/_catalog/{database}.db")
    return spark.table(f"`{database}`.`{name}`")
