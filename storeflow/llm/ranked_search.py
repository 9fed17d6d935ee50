"""Rank documents for each query text, skipping whole groups that cannot win.

A document's score for an item is a sum over the item's terms: the term's weight
in the corpus times its impact in the document. Items and documents are both
arranged as trees. A node holds, for each term, the largest weight (or impact)
below it, so the product of two nodes is at least the score of every pair below
them. Where it is less than the weakest score that still counts for any of the
items, all those pairs are skipped at once; the result is the same as without
skipping. Everything is 64-bit integer arithmetic, apart from the logarithm.

The texts are read once to count the items' terms in them; the search works on
these counts, a task at a time, and only each task's best documents are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage

NEAREST = 10
# Items are searched for in blocks of about this many bytes of text.
BLOCK_BYTES = 256_000
ITEM_FAN = 8
DOCUMENT_FAN = 32
# Largest number of impacts held at a time.
DENSE_SIZE = 4_000_000

# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order; none for a missing one."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class ItemNode:
    """Some items (by number), the terms they have and each term's largest weight."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: list[ItemNode]


def _item_tree(weights: list[dict[int, int]]) -> ItemNode:
    """A tree over the items, given each one's weight by term; alike items lie close together."""
    nodes = [ItemNode(np.array([i]), np.array(list(found), np.int64), np.array(list(found.values()), np.int64), [])
             for i, found in enumerate(weights)]
    nodes.sort(key=lambda node: node.terms[np.argsort(node.weights)].tolist())
    while len(nodes) > 1:
        groups = [nodes[i:i + ITEM_FAN] for i in range(0, len(nodes), ITEM_FAN)]
        nodes = []
        for group in groups:
            terms, at = np.unique(np.concatenate([node.terms for node in group]), return_inverse=True)
            largest = np.zeros(len(terms), np.int64)
            np.maximum.at(largest, at, np.concatenate([node.weights for node in group]))
            nodes.append(ItemNode(np.concatenate([node.items for node in group]), terms, largest, group))
    return nodes[0]


class Best:
    """The best documents so far for each item."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64)] * n_items
        self.scores = [np.zeros(0, np.int64)] * n_items
        self.weakest = np.zeros(n_items, np.int64)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[item], ids), np.append(self.scores[item], scores)
        order = np.lexsort([ids, -scores])[:self.k]
        self.ids[item], self.scores[item] = ids[order], scores[order]
        if len(order) == self.k:
            self.weakest[item] = scores[order[-1]]


def _visit(node: ItemNode, levels: list[np.ndarray], level: int, near: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Search the document nodes ``near`` of one level for the items below ``node``."""
    bounds = levels[level][np.ix_(near, node.terms)] @ node.weights
    # An equal score may still win by its smaller id.
    left = (bounds > 0) & (bounds >= best.weakest[node.items].min())
    near = near[left]
    if not len(near):
        return
    if level == 0 and not node.children:
        best.add(node.items[0], ids[near], bounds[left])  # at the bottom of both trees bounds are scores
        return
    if level > 0:
        near = (near[:, None] * DOCUMENT_FAN + np.arange(DOCUMENT_FAN)).ravel()
    for child in node.children or [node]:
        _visit(child, levels, max(level - 1, 0), near, ids, best)


def _document_tree(rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> list[np.ndarray]:
    """Impacts by document and term, then their maxima for wider and wider groups."""
    n = -(-(rows[-1] + 1) // DOCUMENT_FAN) * DOCUMENT_FAN
    levels = [np.zeros((n, n_terms), np.int64)]
    levels[0][rows, terms] = impacts
    while len(levels[-1]) > 1:
        last = levels[-1]
        last = np.pad(last, [(0, -len(last) % DOCUMENT_FAN), (0, 0)])
        levels[-1] = last
        levels.append(last.reshape(-1, DOCUMENT_FAN, n_terms).max(axis=1))
    return levels


def _count_terms(vocabulary: dict[bytes, int]) -> Callable:
    """Number of terms of each text, and how often each of the vocabulary occurs in it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_terms(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                rows.append((len(words), list(found), list(found.values())))
            out = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            out.insert(0, "id", batch["id"].array)
            yield out
    return run


def _search(tree: ItemNode, item_ids: list[int], n_terms: int, k: int, n_docs: int, all_terms: int) -> Callable:
    size = max(DENSE_SIZE // n_terms // DOCUMENT_FAN, 1) * DOCUMENT_FAN

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(item_ids), k)
        for batch in batches:
            # Documents with the same most frequent term are mostly of one language.
            main = [terms[counts.argmax()] for terms, counts in zip(batch["terms"], batch["counts"], strict=True)]
            batch = batch.iloc[np.argsort(main, kind="stable")]
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                rows = np.repeat(np.arange(len(part)), part["terms"].map(len))
                tf = np.concatenate(part["counts"].tolist()).astype(np.int64)
                length = 25 + 75 * part["n"].to_numpy() * n_docs // all_terms
                impacts = 1_000_000_000 * tf // (1000 * tf + 8 * length[rows])
                levels = _document_tree(rows, np.concatenate(part["terms"].tolist()), impacts, n_terms)
                _visit(tree, levels, len(levels) - 1, np.array([0]), part["id"].to_numpy(), best)
        yield pd.DataFrame({
            "item_id": np.repeat(item_ids, [len(ids) for ids in best.ids]),
            "doc_id": np.concatenate(best.ids), "score": np.concatenate(best.scores)})
    return run


def _rank_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    counted = cut_lineage(docs.mapInPandas(
        _count_terms(vocabulary), "id long, n long, terms array<int>, counts array<int>"))
    n_docs, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    tree = _item_tree([{i: n * weights[i] for i, n in Counter(map(vocabulary.get, terms)).items()} for _, terms in items])
    return counted.where("id is not null and size(terms) > 0").mapInPandas(
        _search(tree, [i for i, _ in items], len(vocabulary), k, n_docs, all_terms),
        "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = NEAREST, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents
    with a score of 0 are left out, and equal scores go by the smaller id.

    Items are few beside the documents: they are taken in blocks of bounded size,
    and each block reads the documents once. Items without an id or without terms
    find nothing; of rows that repeat an item's id, the one with the smallest text
    counts. Every row of ``docs`` is a document, repeated ones too. Missing and
    empty texts have no terms and are never found; documents without an id count
    in the corpus figures only. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null").groupBy("id").agg(F.min("text").alias("text"))
    n_blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()  # about BLOCK_BYTES
        with_terms = [(row["id"], terms) for row in rows if (terms := split_terms(row["text"]))]
        if with_terms:
            found = found.union(_rank_block(docs, with_terms, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents of the whole ``documents`` table for each ``benchmark`` item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
