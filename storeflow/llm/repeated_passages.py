"""Remove passages of twenty or more words that an earlier document has shown.

A window is a run of twenty consecutive words. Windows are counted without
sending each one on its own: neighbouring windows that share their minimiser
(the lowest-ranked pair of words inside them) travel together as one packed
string to the bucket of that minimiser. The string holds 64 bits for each window,
a third of what its words would take. Equal windows have equal minimisers, so
they meet in the same bucket, where sorting brings them together. All but the first
of them repeat an earlier one, and their places go back to the documents, which
lose the words.

Pairs of words are ranked from rare to common, so a passage that many documents
quote does not draw the text around it into one bucket. A window that repeats
inside one batch of documents is sent once, and of the others only the place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.words import hash_words, shingles

WINDOW_WORDS = 20
PAIR = 2
# Pairs of words are counted by bin; the counts steer the work and never a result.
BINS = 1 << 14
# Documents are packed in groups of about this many bytes.
GROUP_BYTES = 8_000_000
# Stands for a missing id, so that documents without one come last.
NO_ID = 2**63 - 1
LOWER = 2**32 - 1


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of consecutive texts, with the position of the first, in bounded groups."""
    first, size, group = 0, 0, []
    for at, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > GROUP_BYTES:
            yield first, group
            first, size, group = at, 0, []
        size += len(data)
        group.append(data.split())
    if group:
        yield first, group


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        for _, group in _groups(batch["text"]):
            pairs = shingles(hash_words([word for words in group for word in words]), PAIR)
            counts += np.bincount((pairs % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"bin": found, "n": counts[found]})


def _pair_levels(docs: DataFrame) -> np.ndarray:
    """For each bin of word pairs, how many times it doubles the average count."""
    counts = docs.select("text").mapInPandas(_count_pairs, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    levels = np.zeros(BINS)
    for row in counts.collect():  # at most BINS rows
        levels[row["bin"]] = row["n"]
    return np.log2(np.maximum(levels / max(levels.mean(), 1e-9), 1)).astype(np.uint64)


def _first_places(windows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks the first of each set of equal windows (equal hash and equal key)."""
    order = np.argsort(windows, kind="stable")
    first = np.ones(len(windows), bool)
    w, k = windows[order], keys[order]
    first[order[1:][(w[1:] == w[:-1]) & (k[1:] == k[:-1])]] = False
    return first


def _runs(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of consecutive positions with equal keys."""
    begin = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (keys[1:] != keys[:-1]))) if len(at) else at
    return begin, np.diff(np.append(begin, len(at)))


def _minimisers(pairs: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The lowest rank among the word pairs of each window."""
    low = (levels[(pairs % np.uint64(BINS)).astype(np.int64)] << np.uint64(58)) | (pairs >> np.uint64(6))
    wanted, width = WINDOW_WORDS - PAIR + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def _pack(levels: np.ndarray) -> Callable:
    """Cuts documents (``id``, ``text_id``, ``text``) into packed runs of windows.

    ``at`` holds ``text_id`` and, in its lower half, the position of the first window.
    Windows that an earlier document of the batch has shown only give their number, ``n``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["id", "text_id"], ignore_index=True)
            ids, text_ids = batch["id"].to_numpy(), batch["text_id"].to_numpy(np.int64)
            for first_row, group in _groups(batch["text"]):
                words = [word for found in group for word in found]
                sizes = np.array([len(found) for found in group])
                ends = np.cumsum(sizes)
                if len(words) < WINDOW_WORDS:
                    continue
                hashes = hash_words(words)
                row = np.repeat(np.arange(len(group)), sizes)
                at = np.arange(len(words))
                at = at[at + WINDOW_WORDS <= ends[row]]
                keys = _minimisers(shingles(hashes, PAIR), levels)[at]
                windows = shingles(hashes, WINDOW_WORDS)[at]
                kept = _first_places(windows, keys)

                def places(begin: np.ndarray) -> dict[str, np.ndarray]:
                    rows = row[begin]
                    return {"id": ids[first_row + rows], "at": text_ids[first_row + rows] << 32 | begin - (ends - sizes)[rows]}

                shown = at[~kept]
                begin, length = _runs(shown, np.zeros(len(shown)))
                yield pd.DataFrame(places(shown[begin]) | {"key": begin, "windows": None, "n": length})
                at, keys, packed = at[kept], keys[kept], windows[kept].tobytes()
                begin, length = _runs(at, keys)
                yield pd.DataFrame(places(at[begin]) | {
                    "key": keys[begin].view(np.int64), "n": None,
                    "windows": [packed[a:b] for a, b in zip((8 * begin).tolist(), (8 * (begin + length)).tolist(), strict=True)]})
    return run


def _place(ids: np.ndarray, at: np.ndarray, offset: np.ndarray | int, length: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": ids, "text_id": at >> 32, "place": (at & LOWER) + offset << 32 | length})


def _find_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of windows seen before, from packed runs sorted by bucket and place.

    ``place`` holds the position of a run's first window and, in its lower half, their number.
    A bucket may go on in the next batch; only its distinct windows are kept for that.
    """
    last_key, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        known = batch[batch["n"].notna()]
        yield _place(known["id"].to_numpy(), known["at"].to_numpy(), 0, known["n"].to_numpy(np.int64))
        batch = batch[batch["n"].isna()]
        if not len(batch):
            continue
        windows = np.frombuffer(b"".join(batch["windows"]), np.uint64)
        sizes = np.array([len(packed) // 8 for packed in batch["windows"]])
        row = np.repeat(np.arange(len(batch)), sizes)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row_keys = batch["key"].to_numpy()
        keys = row_keys[row]
        first = _first_places(windows, keys)
        if row_keys[0] == last_key:
            first[(keys == last_key) & np.isin(windows, seen)] = False
        else:
            seen = seen[:0]
        if row_keys[-1] != last_key:
            last_key, seen = row_keys[-1], seen[:0]
        seen = np.append(seen, windows[first & (keys == last_key)])
        row, offset = row[~first], offset[~first]
        begin, length = _runs(offset, row)
        rows = row[begin]
        yield _place(batch["id"].to_numpy()[rows], batch["at"].to_numpy()[rows], offset[begin], length)


def _drop_repeated(text: str | None, places: np.ndarray | None) -> tuple[int, int, str]:
    """Number of words, number removed and the words that stay, given the windows seen before."""
    words = kept = (text or "").encode("utf-8", "replace").split()
    if places is not None:
        starts = places >> 32
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + (places & LOWER) + WINDOW_WORDS - 1, -1)
        stays = np.cumsum(edges[:-1]) == 0
        kept = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")


def _clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [_drop_repeated(*row) for row in zip(batch["text"], batch["places"], strict=True)]
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"], index=batch.index)
        out.insert(0, "id", batch["id"])
        yield out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out each word that lies in a window of twenty words seen earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    All windows are judged on the texts as given. Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that
    stay, joined by one space. Words are told apart by ASCII white space and
    compared exactly.

    A missing text has no words, and one of fewer than twenty loses none. Rows
    that repeat both id and text are one document and lose the same words; rows
    that share only their id are different documents. Documents without an id
    come after all others. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash(text_col).alias("text_id"), F.col(text_col).alias("text"))
    packed = docs.mapInPandas(_pack(_pair_levels(docs)), "key long, id long, at long, windows binary, n int")
    repeated = packed.repartition("key").sortWithinPartitions("key", "id", "at").mapInPandas(
        _find_repeated, "id long, text_id int, place long")
    places = repeated.groupBy("id", "text_id").agg(F.collect_list("place").alias("places"))
    cleaned = docs.join(places, ["id", "text_id"], "left").select("id", "text", "places").mapInPandas(
        _clean, "id long, n_words long, n_removed long, text string")
    return cleaned.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "text")


def documents_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages leave of each text of the whole ``documents`` table."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
