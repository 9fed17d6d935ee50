"""Near-duplicate documents by min-max hashing.

Every document becomes the set of its five-word shingles. Each random
permutation of the shingles gives two signature values, its minimum and its
maximum, so 64 permutations give the 128 values that are cut into 32 bands of
four. Two documents that agree in a band are compared on their full sets and
linked when at least three quarters of their joint shingles are shared.

Large groups of copies cost no more than other rows. Documents with equal sets
are represented by one of them, and the members of a band are first compared
with one hub, the member with the smallest id, instead of with one another.
Two members can be like each other and unlike the hub. Documents that are alike
share one of the first shingles of either, in any order common to both, so
members of different components that share such a shingle are compared as well.
With rare shingles first in that order, these are few, and no link that could join
two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storeflow.llm.graph import components
from storeflow.llm.words import mix, shingle_set
from storeflow.workspace import cut_lineage

PERMUTATIONS = 64
BAND_VALUES = 4
SIMILAR_PERCENT = 75

_numbers = np.random.default_rng(20240501)
FACTORS = (_numbers.integers(0, 2**32, PERMUTATIONS, np.uint32) | np.uint32(1))[:, None]
OFFSETS = _numbers.integers(0, 2**32, PERMUTATIONS, np.uint32)[:, None]
CHUNK = 4096


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum and maximum of a non-empty set under each permutation."""
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), CHUNK):
        values = short[start:start + CHUNK] * FACTORS + OFFSETS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def bands(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of signature values."""
    rows = values.reshape(-1, BAND_VALUES).astype(np.uint64)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys) + rows[:, i]
    return mix(keys).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingle_set(text)
            if len(found):
                rows.append((len(found), xxh3_128_digest(found.tobytes()), bands(signature(found))))
            else:
                rows.append((0, None, None))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])
        out.insert(0, "id", batch["id"].to_numpy())
        yield out


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs that are alike on their full sets."""
    hub, of_hub = None, None
    for batch in batches:
        alike = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
            if a != hub:
                hub, of_hub = a, shingle_set(text_a)
            other = shingle_set(text_b)
            shared = len(np.intersect1d(of_hub, other, assume_unique=True))
            alike.append(100 * shared >= SIMILAR_PERCENT * (len(of_hub) + len(other) - shared))
        yield batch.loc[alike, ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return cut_lineage(both.select("a", "b", "text_a", "text_b").mapInPandas(_alike, "a long, b long"))


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document (``id``, ``component``, ``n`` shingles) and ``shingle``."""
    for batch in batches:
        for own, component, text in zip(batch["id"], batch["component"], batch["text"], strict=True):
            found = shingle_set(text).view(np.int64)
            yield pd.DataFrame({"id": own, "component": component, "n": len(found), "shingle": found})


def _spanning(entries: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in more than one component, with their number of rows."""
    return (entries.groupBy(key)
            .agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select(key, "holders"))


def _open_pairs(members: DataFrame, parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of documents in different components that may still be alike.

    ``members`` lists the documents (``id``) of each band (``key``). Those whose
    bands lie in one component are done. The shingles of the others get one common
    order: first those found in one component only, then from rare to common. Of two
    alike documents each has the first shingle they share within its first quarter
    (and one more), and what follows it must be enough for the similarity asked for.
    A passage that many documents quote comes last, so it brings hardly any together.
    """
    members = members.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    open_ids = members.join(_spanning(members, "key"), "key").select("id", "component").distinct()
    rows = texts.join(open_ids, "id").select("id", "component", "text").mapInPandas(
        _shingle_rows, "id long, component long, n int, shingle long")
    shared = rows.join(_spanning(rows, "shingle"), "shingle")
    first = (
        shared.groupBy("id", "component", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
        .select("id", "component", "n", F.posexplode(F.slice(
            "shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - F.ceil(F.col("n") * SIMILAR_PERCENT / 100).cast("int") + 1)))
            .alias("at", "entry"), F.size("shared").alias("n_shared"))
        # How many shingles the document has from this one on.
        .select("id", "component", "n", (F.col("n_shared") - F.col("at")).alias("rest"), F.col("entry.shingle").alias("shingle")))
    first = cut_lineage(first)
    # Most documents of a group lie in one component; the others are paired with all.
    largest = first.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    others = first.join(largest, "shingle").where("component <> main")
    x, y = others.alias("x"), first.alias("y")
    together = 100 * F.least("x.rest", "y.rest")
    return cut_lineage(
        x.join(y, F.expr("x.shingle = y.shingle and x.component <> y.component")
               & (together >= SIMILAR_PERCENT * (F.col("x.n") + F.col("y.n") - F.least("x.rest", "y.rest"))))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least 75% alike.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that smallest document).

    A missing or blank text has no shingles and is linked with nothing. A text
    of fewer than five words is one shingle. Rows that repeat an id are one
    document each with that id. A row without an id has no component and is
    kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(docs.mapInPandas(
        _sketch, "id long, n_shingles long, set_key binary, bands array<long>"))
    sets = cut_lineage(
        sketches.where("set_key is not null and id is not null")
        .groupBy("set_key").agg(F.min("id").alias("first_id")))
    first = sketches.join(sets, "set_key").where("id = first_id").dropDuplicates(["id", "set_key"])
    entries = cut_lineage(first.select("id", F.explode("bands").alias("key")))
    hubs = entries.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("high")).where("a < high").select("key", "a")
    bands_of = cut_lineage(entries.join(hubs, "key"))
    pairs = bands_of.where("a <> id").select("a", F.col("id").alias("b")).distinct()
    texts = cut_lineage(docs.join(bands_of.select("id").distinct(), "id").dropDuplicates(["id"]))

    links = _links(pairs, texts)
    more = _open_pairs(bands_of.select("key", "id"), components(links), texts)
    parts = components(links.union(_links(more, texts)))

    members = sketches.select("id", "n_shingles", "set_key")
    groups = sets.join(parts, sets["first_id"] == parts["node"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return members.join(cut_lineage(groups), "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def documents_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
