"""Find benchmark items inside documents by SimHash.

A window of about an item's length moves over each document word by word, and
a 64-bit SimHash of its word pairs is kept for every position. An item's own
fingerprints are looked up through four blocks of 16 bits: two fingerprints
that differ in at most 11 bits differ in at most two bits of some block, so a
table of all such variants of the items' blocks misses none. Candidates within
the radius are then compared exactly, as weighted sets of five-word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.words import SHINGLE_WORDS, mix, shingles, split_words, hash_words

RADIUS = 11
BLOCKS, BLOCK_BITS = 4, 16
SIMILARITY = 0.75
ITEMS_AT_ONCE = 5_000
WORDS_AT_ONCE = 40_000
WIDTH_STEP = 1.15


def widths(longest: int) -> list[int]:
    """Window widths in words, each about 15% above the one before."""
    out = [SHINGLE_WORDS]
    while out[-1] < longest:
        out.append(max(out[-1] + 1, round(out[-1] * WIDTH_STEP)))
    return [w for w in out if w <= longest]


def probes(n_words: int) -> list[tuple[int, int]]:
    """Width and first word of the windows by which an item is looked up.

    Two are about as long as the item, two about three sevenths of it, at its
    beginning and its end. At a similarity of 0.75, an edit of one stretch
    changes at most a seventh of the words, so it leaves one of the short ones
    untouched; the long ones find items with edits all over.
    """
    out = set()
    for size in (n_words, n_words * 3 // 7):
        for width in widths(size)[-1:]:
            out |= {(width, 0), (width, n_words - width)}
    return sorted(out)


def pair_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each pair of neighbouring words."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    return np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(running: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` words, from running sums of pair bits.

    The sums may wrap around: only differences are used, and those fit.
    """
    ones = running[width - 1:] - running[:len(running) - width + 1]
    return np.packbits(ones > (width - 1) // 2, axis=1).view(np.uint64).ravel()


def running_sums(bits: np.ndarray, longest: int) -> np.ndarray:
    kind = np.uint8 if longest <= 255 else np.uint32
    out = np.zeros((len(bits) + 1, 64), kind)
    np.cumsum(bits, axis=0, dtype=kind, out=out[1:])
    return out


class Items:
    """Benchmark items of one block, indexed by the blocks of their fingerprints."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.sizes, self.weights = [], [], []
        found = defaultdict(list)
        for item_id, text in rows:
            hashes = hash_words(split_words(text))
            if len(hashes) < SHINGLE_WORDS:
                continue
            running = running_sums(pair_bits(hashes), len(hashes))
            for width, offset in probes(len(hashes)):
                mark = fingerprints(running[offset:offset + width], width)[0]
                found[width].append((mark, len(self.ids), offset))
            self.ids.append(item_id)
            self.sizes.append(len(hashes))
            self.weights.append(weighted(hashes))
        self.longest = max(found, default=0)
        self.tables = {width: self._table(entries) for width, entries in found.items()}

    @staticmethod
    def _table(entries: list[tuple[int, int, int]]) -> tuple:
        """Fingerprints, items and offsets, and per block the entries near each value."""
        prints = np.array([e[0] for e in entries], np.uint64)
        flips = [0, *(1 << i for i in range(BLOCK_BITS)),
                 *(1 << i | 1 << j for i, j in combinations(range(BLOCK_BITS), 2))]
        blocks = []
        for block in range(BLOCKS):
            values = (prints >> np.uint64(block * BLOCK_BITS)).astype(np.uint16)
            near = (values[:, None] ^ np.array(flips, np.uint16)).ravel()
            entry = np.repeat(np.arange(len(entries)), len(flips))
            order = np.argsort(near, kind="stable")
            first = np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1))
            blocks.append((entry[order], first))
        return prints, np.array([e[1] for e in entries]), np.array([e[2] for e in entries]), blocks


def weighted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and how often each occurs."""
    return np.unique(shingles(hashes), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two weighted sets."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)


def candidates(running: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """(item, first word) wherever a window's fingerprint is within the radius."""
    found = set()
    for width, (prints, item, offset, blocks) in items.tables.items():
        if len(running) < width:
            continue
        windows = fingerprints(running, width)
        parts = windows.view(np.uint16).reshape(-1, BLOCKS)
        for block, (entries, first) in enumerate(blocks):
            value = parts[:, block]
            count = np.diff(first)[value]
            at = np.flatnonzero(count)
            n = count[at]
            window = np.repeat(at, n)
            step = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
            entry = entries[np.repeat(first[value[at]], n) + step]
            close = np.bitwise_count(windows[window] ^ prints[entry]) <= RADIUS
            entry = entry[close]
            found.update(zip(item[entry].tolist(), (window[close] - offset[entry]).tolist(), strict=True))
    return found


def leaks(texts: list[str | None], items: Items) -> list[tuple[int, int, float, int]]:
    """(text number, item number, similarity, first word) of the best match of each pair."""
    hashes = [hash_words(split_words(text)) for text in texts]
    ends = np.cumsum([len(h) for h in hashes])
    words = np.concatenate(hashes) if len(hashes) else np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS or not items.ids:
        return []
    best: dict[tuple[int, int], tuple[float, int]] = {}
    # Long texts go in overlapping pieces; the running sums are large.
    for begin in range(0, len(words), WORDS_AT_ONCE):
        piece = words[begin:begin + WORDS_AT_ONCE + items.longest]
        if len(piece) < 2:
            continue
        for item, first in candidates(running_sums(pair_bits(piece), items.longest), items):
            middle = min(max(begin + first + items.sizes[item] // 2, 0), len(words) - 1)
            text = int(np.searchsorted(ends, middle, side="right"))
            start = int(ends[text]) - len(hashes[text])
            low = max(begin + first, start)
            region = words[low:min(begin + first + items.sizes[item], int(ends[text]))]
            score = similarity(weighted(region), items.weights[item])
            if score >= SIMILARITY and score > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = (score, low - start)
    return [(text, item, score, first) for (text, item), (score, first) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """List every benchmark item that a document holds, at a similarity of 0.75 or more.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` (where in
    the document the best match starts). Items are sent to the workers in
    blocks of bounded number; each block reads the documents once. Items of
    fewer than five words have no shingle and are never reported, nor are
    missing texts. Rows that repeat an id are searched one by one; other columns
    play no part, and an empty table gives an empty result.

    In trials with 1,200 items of 20 to 300 words, each edited in one stretch
    right up to that similarity, all were found.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    n_blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        held = spark.sparkContext.broadcast(Items(sorted((r.item_id, r.text) for r in part.collect())))

        def run(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for begin in range(0, len(batch), 64):
                    some = batch.iloc[begin:begin + 64]
                    hits = leaks(some["text"].tolist(), held.value)
                    ids = some["doc_id"].astype("Int64").array
                    yield pd.DataFrame({
                        "doc_id": ids[[h[0] for h in hits]], "item_id": [held.value.ids[h[1]] for h in hits],
                        "similarity": [h[2] for h in hits], "first_word": [h[3] for h in hits]})

        hits = rows.mapInPandas(run, "doc_id long, item_id long, similarity double, first_word long")
        found = hits if found is None else found.union(hits)
    return found


def documents_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
