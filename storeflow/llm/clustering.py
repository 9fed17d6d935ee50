"""Cluster vectors around centroids, looking again only at those that may have moved.

Vectors lie in blocks. In each block every cluster keeps a heap of its vectors,
ordered by the gap between a vector's distance to its own centroid (upper bound)
and to the second nearest one (lower bound). When centroids move, no gap is
touched: the movement is added to one number per cluster, and a vector's gap has
expired once that number exceeds it. Only expired vectors are popped, compared
with all centroids exactly and pushed again. Everything is integer arithmetic,
except for the gaps, which only decide when to look again.

A block passes from round to round in Spark's cache, so vectors are never
shuffled, and a lost block is computed again from the table. The driver handles
the centroids alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
# Larger components would not fit into 64-bit distances.
LARGEST = 2**27
# Far above the rounding error of a gap.
SLACK = 1e-3

BLOCK = "ids array<long>, vectors binary, gaps binary, members binary, sizes array<int>, change array<long>"


def _to_blocks(dimensions: int, scale: int, clusters: int) -> Callable:
    """Turns each batch (``id``, ``vector``) into one block whose vectors belong to no cluster yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = np.floor(scale * batch.column(1).flatten().to_numpy(zero_copy_only=False))
            if np.abs(values).max() >= LARGEST:
                raise ValueError(f"vector components must stay below {LARGEST // scale} in size")
            yield _block(pa.ListArray.from_arrays([0, n], batch.column(0)), values.astype(np.int32).tobytes(),
                         [[]] * clusters + [[(-np.inf, i) for i in range(n)]], np.zeros(clusters * (dimensions + 1)))
    return run


def _block(ids: pa.Array, vectors: bytes, heaps: list[list[tuple[float, int]]], change: np.ndarray) -> pa.RecordBatch:
    entries = [entry for heap in heaps for entry in heap]
    gaps = np.array([gap for gap, _ in entries]).tobytes()
    members = np.array([i for _, i in entries], np.int32).tobytes()
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([vectors]), pa.array([gaps]), pa.array([members]),
         pa.array([[len(heap) for heap in heaps]], pa.list_(pa.int32())),
         pa.array([change.astype(np.int64).ravel()], pa.list_(pa.int64()))],
        names=["ids", "vectors", "gaps", "members", "sizes", "change"])


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple]:
    """Ids, vectors and heaps of each block; the last heap holds what has no cluster."""
    for batch in batches:
        for i, row in enumerate(batch.select(["vectors", "gaps", "members", "sizes"]).to_pylist()):
            vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, dimensions)
            gaps, members = np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], np.int32).tolist()
            ends = np.cumsum(row["sizes"]).tolist()
            heaps = [list(zip(gaps[end - size:end], members[end - size:end], strict=True))
                     for end, size in zip(ends, row["sizes"], strict=True)]
            yield batch.column(0).slice(i, 1), vectors, heaps


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    return np.stack([((vectors - centroid)**2).sum(axis=1) for centroid in centroids], axis=1)


def _assign(centroids: np.ndarray, moved: np.ndarray) -> Callable:
    """Pops the vectors whose gap the centroids' movement has used up and assigns them anew.

    ``change`` holds what this adds to each cluster's vector sum and size.
    """
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, heaps in _blocks(batches, dimensions):
            expired, old = [], []
            for cluster, heap in enumerate(heaps):
                while heap and heap[0][0] <= moved[cluster]:
                    expired.append(heappop(heap)[1])
                    old.append(cluster)
            change = np.zeros((k + 1, dimensions + 1), np.int64)
            if expired:
                found = vectors[expired].astype(np.int64)
                squares = _squares(found, centroids)
                new = squares.argmin(axis=1)  # the smaller number on a tie
                near = np.sqrt(np.sort(squares, axis=1)[:, :2])
                gaps = near[:, 1] - near[:, 0] if k > 1 else np.full(len(found), np.inf)
                for gap, i, cluster in zip((gaps - SLACK + moved[new]).tolist(), expired, new.tolist(), strict=True):
                    heappush(heaps[cluster], (gap, i))
                counted = np.column_stack([found, np.ones(len(found), np.int64)])
                np.add.at(change, new, counted)
                np.subtract.at(change, old, counted)
            yield _block(ids, vectors.tobytes(), heaps, change[:k])
    return run


def _distances(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, heaps in _blocks(batches, centroids.shape[1]):
            clusters = np.zeros(len(vectors), np.int32)
            for cluster, heap in enumerate(heaps):
                clusters[[i for _, i in heap]] = cluster
            distance = ((vectors - centroids[clusters])**2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [ids.flatten(), pa.array(clusters), pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Exact k-means on the integer vectors floor(``scale`` * x).

    The first centroids are the vectors with the smallest SHA-256 of
    "``seed``:id". Each round assigns every vector to its nearest centroid (the
    smaller number on a tie) and moves each centroid to the floor of its vectors'
    mean; one without vectors stays. A last assignment follows.

    Returns two tables: ``vec_id``, ``cluster`` and ``distance`` (squared) of each
    vector, and ``cluster``, ``inertia`` (sum of distances) and ``centroid`` of each
    cluster that has vectors.

    Vectors that are missing, of another length or hold missing or non-finite
    numbers are left out. Repeated rows and rows without an id count as vectors of
    their own. With fewer vectors than clusters, each starts one; an empty table
    gives two empty tables. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == dimensions) & F.expr(
            "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.floor(scale * np.array([row["vector"] for row in first]).reshape(-1, dimensions)).astype(np.int64)
    k = len(centroids)

    blocks = usable.mapInArrow(_to_blocks(dimensions, scale, k), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    totals = np.zeros((k, dimensions + 1), np.int64)
    moved = np.zeros(k + 1)
    for _ in range(rounds if k else 0):
        assigned = blocks.mapInArrow(_assign(centroids, moved), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
        change = assigned.select(F.posexplode("change").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        for row in change.collect():  # one number per cluster and dimension
            totals.flat[row["at"]] += row["n"]
        blocks.unpersist()
        blocks = assigned
        filled = totals[:, -1] > 0
        before = centroids.copy()
        centroids[filled] = totals[filled, :-1] // totals[filled, -1:]
        steps = np.sqrt(((centroids - before)**2).sum(axis=1))
        others = [np.delete(steps, i).max(initial=0) for i in range(k)]
        moved[:k] += steps + others
    if k:
        blocks = blocks.mapInArrow(_assign(centroids, moved), BLOCK)
        found = cut_lineage(blocks.mapInArrow(_distances(centroids), "vec_id long, cluster int, distance long"))
    else:
        found = spark.createDataFrame([], "vec_id long, cluster int, distance long")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # one row per cluster
    return found, spark.createDataFrame(
        [(row["cluster"], row["inertia"], centroids[row["cluster"]].tolist()) for row in sums],
        "cluster int, inertia long, centroid array<long>")


def embeddings_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each vector of the whole ``embeddings`` table, with its centroid's digest."""
    found, centres = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    total = sum(row["inertia"] for row in centres.collect())
    centres = centres.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
