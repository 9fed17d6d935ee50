"""Publishing tables so that readers never see a half-written one.

A published table lives under ``<root>/<name>/``. Each write goes to a new
``v-<version>`` folder; only after Spark has finished writing every file does
a commit marker ``_commits/<version>``, holding the table's schema, get its
name. Readers take the newest commit, so a job that stops mid-write leaves the
previous version readable, and a rerun simply commits a newer one. Markers are written through the Hadoop file system API,
so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.operators.dedup import deduplicate

COMMITS = "_commits"
BUCKET = "__bucket"
STAMP_LENGTH = 20 + 1 + 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file that appears under its name only once it is complete."""
    fs, hidden = _fs(spark, f"{folder}/.{name}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, _fs(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not commit {folder}/{name}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def _committed(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed versions, oldest commit first: their names end in the commit's time."""
    found = [n for n in _list_names(spark, f"{root}/{name}/{COMMITS}") if not n.startswith(".")]
    return sorted(found, key=lambda version: version[-STAMP_LENGTH:])


def exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``name`` has at least one committed version under ``root``."""
    return bool(_committed(spark, root, name))


def find_version(spark: SparkSession, root: str, name: str, prefix: str) -> str | None:
    """The committed version of ``name`` named ``prefix`` or starting ``prefix-``."""
    found = [n for n in _committed(spark, root, name) if n == prefix or n.startswith(prefix + "-")]
    return found[-1] if found else None


def has_version(spark: SparkSession, root: str, name: str, prefix: str) -> bool:
    """Whether a version of ``name`` with this name or prefix has been committed."""
    return find_version(spark, root, name, prefix) is not None


def version_before(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    """The greatest committed version of ``name`` ordered before ``version``
    (a version name or prefix)."""
    older = [n for n in _committed(spark, root, name) if n < version]
    return max(older) if older else None


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The version committed last, whatever its prefix."""
    names = _committed(spark, root, name)
    return names[-1] if names else None


def _new_version(prefix: str | None) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # STAMP_LENGTH characters
    return f"{prefix}-{stamp}" if prefix else stamp


def publish_table(df: DataFrame, root: str, name: str, version_prefix: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it.

    Returns the committed version. The write is a full replacement: readers
    switch from the old version to the new one only at the commit. Every
    version goes to a new folder (named by ``version_prefix``, the time and a
    random suffix), so no existing file is ever overwritten; a version left
    uncommitted by a stopped job is simply never read.
    """
    spark = df.sparkSession
    version = _new_version(version_prefix)
    data = f"{root}/{name}/v-{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    _write_text(spark, f"{root}/{name}/{COMMITS}", version, df.schema.json())
    return version


def read_published(spark: SparkSession, root: str, name: str,
                   version: str | None = None) -> DataFrame:
    """Read the latest committed version of ``name`` (or a given version)."""
    version = version or latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    commit = read_commit(spark, root, name, version)
    schema = T.StructType.fromJson(commit.get("schema", commit))
    if "buckets" in commit:
        return read_buckets(spark, root, name, schema, commit["buckets"])
    return spark.read.schema(schema).parquet(f"{root}/{name}/v-{version}")


def read_commit(spark: SparkSession, root: str, name: str, version: str) -> dict:
    """What a commit marker holds: the table's schema, or schema and buckets."""
    return json.loads(_read_text(spark, f"{root}/{name}/{COMMITS}/{version}"))


def read_buckets(spark: SparkSession, root: str, name: str, schema: T.StructType, buckets: dict[str, str]) -> DataFrame:
    """The rows of the given buckets, each from the version that wrote it last."""
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{root}/{name}/v-{version}/{BUCKET}={bucket}" for bucket, version in buckets.items()])


def _rewrite_buckets(keys: DataFrame, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], root: str,
                     name: str, key: str, base: str | None, version_prefix: str | None, n_buckets: int,
                     order_by: list[Column] | None = None) -> str:
    """Write anew the buckets in which ``keys`` lie; ``merge`` turns their old rows into the new ones.

    With ``order_by``, only the first of these per key stays. The new commit takes
    all other buckets from the versions that wrote them last.
    """
    spark = keys.sparkSession
    base = base or latest_version(spark, root, name)
    commit = read_commit(spark, root, name, base) if base else {"buckets": {}, "n_buckets": n_buckets}
    bucket = F.pmod(F.xxhash64(key), F.lit(commit["n_buckets"])).cast("int")
    old, kept = {}, commit["buckets"]
    if kept:
        touched = {str(row[0]) for row in keys.select(bucket).distinct().collect()}  # at most n_buckets
        old = {b: version for b, version in kept.items() if b in touched}
        kept = {b: version for b, version in kept.items() if b not in touched}
    merged = merge(read_buckets(spark, root, name, schema, old)).withColumn(BUCKET, bucket).repartition(BUCKET)
    if order_by:
        merged = deduplicate(merged, [BUCKET, key], order_by)
    version = _new_version(version_prefix)
    data = f"{root}/{name}/v-{version}"
    merged.write.mode("errorifexists").partitionBy(BUCKET).parquet(data)
    written = [n.partition("=")[2] for n in _list_names(spark, data) if n.startswith(f"{BUCKET}=")]
    _write_text(spark, f"{root}/{name}/{COMMITS}", version, json.dumps(
        {"schema": json.loads(schema.json()), "n_buckets": commit["n_buckets"],
         "buckets": kept | dict.fromkeys(written, version)}))
    return version


def upsert_table(batch: DataFrame, root: str, name: str, key: str, order_by: list[Column], base: str | None = None,
                 version_prefix: str | None = None, n_buckets: int = 64) -> str:
    """Merge ``batch`` into table ``name``: the first row per ``key`` in ``order_by`` order stays.

    Rows lie in buckets by the hash of their key. Only the buckets that the batch
    touches are read and written, to new files. ``base`` is the version to merge into,
    by default the newest. A table keeps the number of buckets that it was made with.
    """
    return _rewrite_buckets(batch, batch.schema, lambda old: old.unionByName(batch), root, name, key, base,
                            version_prefix, n_buckets, order_by)


def replace_rows(rows: DataFrame, keys: DataFrame, root: str, name: str, key: str, base: str | None = None,
                 version_prefix: str | None = None, n_buckets: int = 64) -> str:
    """Put ``rows`` in place of all rows of table ``name`` whose ``key`` is among ``keys``.

    ``keys`` has a column named ``key`` with the key of every row in ``rows``, and of those
    that only go; NULL is a key like any other. Buckets and ``base`` are as in :func:`upsert_table`.
    """
    gone = keys.select(F.col(key).alias("__gone"))
    return _rewrite_buckets(
        keys, rows.schema,
        lambda old: old.join(gone, F.col(key).eqNullSafe(F.col("__gone")), "left_anti").unionByName(rows),
        root, name, key, base, version_prefix, n_buckets)


def land_full_refresh(df: DataFrame, root: str, name: str, extracted_at=None) -> DataFrame:
    """Replace the landed table ``name`` with this snapshot and return it.

    With ``extracted_at`` (a Column or timestamp text), every row is stamped
    with that extraction time; otherwise the rows keep their own. Rows that
    are no longer in the source disappear, and nothing is appended.
    """
    if extracted_at is not None:
        stamp = extracted_at if not isinstance(extracted_at, str) else F.lit(extracted_at).cast("timestamp")
        df = df.withColumn("_extracted_at", stamp)
    publish_table(df, root, name)
    return read_published(df.sparkSession, root, name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a session view without storing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
