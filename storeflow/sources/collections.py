"""Reading document collections and landed tables.

``read_collection`` reads a whole collection export (Parquet, JSON lines or
any Spark source) with an explicit nested schema. ``read_table`` reads one
of the named tables of a data folder, ``<folder>/<name>.parquet``, applying
the known schema so that column types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.sources.exports import parse_all_documents
from storeflow.sources.schemas import TABLE_SCHEMAS


def read_collection(spark: SparkSession, source: str, schema: T.StructType | None = None,
                    format: str = "parquet", **options) -> DataFrame:
    """Read a whole document collection with its nesting.

    With a schema, fields absent from the files become typed NULL columns and
    nested structs keep the declared shape; without one, the source infers it.
    JSON files with a schema hold one object per line. Their values may be wrapped
    with their type, as in ``{"$date": ...}``, and reading fails at a line that
    does not fit; :func:`~storeflow.sources.exports.parse_documents` sets such lines aside.
    """
    if format == "json" and schema is not None:
        lines = spark.read.options(**options).text(source).select(F.col("value").alias("doc"))
        return parse_all_documents(lines.where(F.trim("doc") != ""), schema)
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table of a data folder with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
