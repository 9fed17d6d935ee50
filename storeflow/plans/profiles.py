"""Profiles of landed data: what each column holds, and which fields documents have."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.sources.collections import read_table
from storeflow.sources.schemas import TABLE_SCHEMAS

PROFILED_TABLES = ["order_docs", "customer_docs", "archived_orders", "cutover_orders", "segment_history", "web_hits"]
LONGEST_VALUE = 64


def _value_text(field: T.StructField) -> Column:
    """Text that is equal for equal values only; a long one stands as its SHA-256."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)):
        text = F.to_json(value, {"ignoreNullFields": "false"})
    elif isinstance(kind, T.TimestampType):
        text = F.unix_micros(value).cast("string")
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        text = (value + F.lit(0.0)).cast("string")  # -0.0 equals 0.0
    else:
        text = value.cast("string")
    return F.when(F.length(text) > LONGEST_VALUE, F.sha2(text, 256)).otherwise(text)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per top-level column: rows, NULLs, blank texts, distinct values and
    how often the most frequent value occurs.

    All counts are exact. The table is read once; equal values are counted within
    each task before the shuffle, so a value that fills a column costs one row a task.
    """
    cells = F.array(*[F.struct(
        F.lit(field.name).alias("column_name"), _value_text(field).alias("value"),
        (F.trim(f"`{field.name}`") == "" if isinstance(field.dataType, T.StringType) else F.lit(False)).alias("blank"))
        for field in df.schema])
    counted = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value", "cell.blank").count()
    known = F.col("value").isNotNull()
    found = counted.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(~known, F.col("count"))).alias("null_count"),
        F.sum(F.when(F.col("blank"), F.col("count"))).alias("blank_count"), F.count_if(known).alias("distinct_count"),
        F.max(F.when(known, F.col("count"))).alias("top_count"))
    # An empty table has columns too.
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the landed tables."""
    return reduce(DataFrame.unionAll, [
        profile_columns(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in PROFILED_TABLES])


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(n) FILTER (WHERE {"trim(v) = ''" if isinstance(field.dataType, T.StringType) else "false"}), 0) AS BIGINT) AS blank_count,
       count(*) FILTER (WHERE v IS NOT NULL) AS distinct_count, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count
FROM (SELECT {field.name} AS v, count(*) AS n FROM {table} GROUP BY 1)"""
    for table in PROFILED_TABLES for field in TABLE_SCHEMAS[table])


class _Object(list):
    """The members of a JSON object as (key, value) pairs, repeated keys included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(text: str) -> Iterator[tuple[str, str]]:
    """Path and type of every value in a JSON document, as ``document_fields`` names them."""
    try:
        document = json.loads(text, object_pairs_hook=_Object, parse_constant=_no_constant)
    except ValueError:
        document = None
    if not isinstance(document, _Object):
        yield "$", "unreadable"
        return
    left = [("$", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, _Object):
            if len(value) == 1 and value[0][0].startswith("$"):
                yield path, value[0][0]
                continue
            yield path, "object"
            left += [(f"{path}.{key}", member) for key, member in value]
        elif isinstance(value, list):
            yield path, "array"
            left += [(f"{path}[]", member) for member in value]
        elif value is None:
            yield path, "null"
        else:
            yield path, "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"


def document_fields(lines: DataFrame, group: str = "collection", text_col: str = "doc") -> DataFrame:
    """Which fields the JSON documents of each ``group`` have, of which types, and how often.

    ``$`` is the document, ``.key`` a member and ``[]`` an array's element. A value
    wrapped with its type, such as ``{"$date": ...}``, has that type and nothing
    inside. A line that is not a complete JSON object, or is missing, counts as
    ``unreadable``. Each batch of lines is reduced to its counts before the shuffle.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, with_value = Counter(), Counter()
            for name, text in zip(batch[group], batch[text_col], strict=True):
                found = Counter(fields_of(text or ""))
                for (path, kind), n in found.items():
                    values[name, path, kind] += n
                    with_value[name, path, kind] += 1
            yield pd.DataFrame([(*key, n, with_value[key]) for key, n in values.items()],
                               columns=[group, "path", "type", "value_count", "line_count"])

    counts = lines.select(group, text_col).mapInPandas(
        run, f"`{group}` string, path string, type string, value_count long, line_count long")
    return counts.groupBy(group, "path", "type").agg(
        F.sum("value_count").alias("value_count"), F.sum("line_count").alias("line_count"))


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of all documents in a document store's dump."""
    return document_fields(read_table(spark, data_dir, "document_dump"))
